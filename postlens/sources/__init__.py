"""Readers for the archive's tables and for raw CSV exports."""
