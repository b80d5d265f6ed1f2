"""Continuous ingestion of landing archives, each filing once, surviving restarts.

The archives arrive as a stream (a ``binaryFile`` landing zone, or a table
of deliveries read as Parquet files) in order of arrival. Each micro-batch
is handled in ``foreachBatch``: its member rows are staged, filings already
held are dropped, and the rest are appended to the ledger at the target.
The stream's checkpoint records committed batches; a batch replayed after a
failure finds its own committed filings held and appends nothing twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans.ingest import append_new_filings, appended_ledger
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.session import work_path
from ledgerlens.sources.tables import read_table_stream

log = logging.getLogger(__name__)


def ingest_batch(spark: SparkSession, target: str):
    """The ``foreachBatch`` handler appending new filings of one micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        archives = batch.select("path", "modified", "length", "content")
        append_new_filings(
            spark, archives, target, None, f"batch{batch_id:08d}", prefer_latest=False
        )

    return handle


def start_archive_ingest(archives: DataFrame, target: str, trigger: dict | None = None):
    """Start the ingestion query over a streaming archives DataFrame."""
    spark = archives.sparkSession
    writer = (
        archives.writeStream.foreachBatch(ingest_batch(spark, target))
        .option("checkpointLocation", f"{target}/_checkpoint")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def streamed_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The ledger rows appended so far by the streaming ingestion at ``target``."""
    return appended_ledger(spark, target).select("statement", *LEDGER_COLUMNS)


def streaming_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the archive stream over the deliveries table until caught up.

    Each filing is taken from the first archive that carries it (earliest
    modified, then smallest path); copies in later archives are dropped.
    Running it again with the same ``target`` resumes from the checkpoint.
    Returns the ingested ledger.
    """
    target = target or work_path(spark, "streaming_ingest")
    archives = read_table_stream(spark, root, "archives").select("path", "modified", "length", "content")
    query = start_archive_ingest(archives, target)
    query.awaitTermination()
    return streamed_ledger(spark, target)
