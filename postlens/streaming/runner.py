"""Running a stream to completion through an idempotent batch handler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from postlens.plans.ledger import LedgerTable


def epoch_key(epoch_id: int) -> str:
    return f"s{epoch_id:012d}"


def run_until_idle(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop; a later call resumes from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_once(table: LedgerTable, epoch_id: int, df: DataFrame, sort_by: list[str] | None = None) -> None:
    """Write ``df`` as the batch of micro-batch ``epoch_id`` unless that batch is already committed."""
    key = epoch_key(epoch_id)
    if table.is_committed(key):
        return
    table.write_batch(key, df, sort_by=sort_by)
    table.commit(key, [(key, "answered", table.rows_in(key))])
