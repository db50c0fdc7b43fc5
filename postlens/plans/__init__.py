"""Jobs over the archive's tables: each takes a session and the folder holding the tables."""
