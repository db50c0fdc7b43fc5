"""The commit log: batches become visible only when committed, and rewrites replace."""

from __future__ import annotations

from pyspark.sql import types as T

from postlens.plans.ledger import LedgerTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_uncommitted_batches_stay_invisible(spark, out_dir):
    table = LedgerTable(spark, out_dir, SCHEMA)
    assert table.create() and not table.create()
    assert table.read().count() == 0
    table.write_batch("b1", spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA))
    assert table.read().count() == 0
    table.commit("b1", [("unit-1", "done", 2)])
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1), ("b", 2)]


def test_rewrite_replaces_a_half_written_batch(spark, out_dir):
    table = LedgerTable(spark, out_dir, SCHEMA)
    table.create()
    table.write_batch("b1", spark.createDataFrame([("stale", 9)], SCHEMA))
    table.write_batch("b1", spark.createDataFrame([("a", 1)], SCHEMA))
    table.commit("b1", [])
    table.commit("b1", [])
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]
    assert table.is_committed("b1") and not table.is_committed("b2")
