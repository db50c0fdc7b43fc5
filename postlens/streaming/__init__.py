"""Structured Streaming versions of the loading, lookup, search, answer and embedding jobs.

Every stream keeps a checkpoint and writes through ``foreachBatch`` into
tables whose batches are committed one at a time (see
:mod:`postlens.plans.ledger`), keyed by the micro-batch id. A micro-batch
that is replayed after a failure rewrites its own batch instead of adding a
second copy, and one already committed is skipped, so each input is answered
once across stops and restarts.
"""
