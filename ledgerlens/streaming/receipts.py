"""Continuous counts of filing deliveries per month of receipt.

Index rows arrive in any order and none is late-dropped (no watermark). The
stateful aggregation is keyed by (month, company), so a busy month is spread
over many state keys; each micro-batch's updated keys are written to a
changelog partition named after the batch id (rewritten if the batch is
replayed), and readers take the latest value per key. Restarting from the
checkpoint restores the state without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.filings import late_flag, utc_date
from ledgerlens.session import path_exists, work_path
from ledgerlens.sources.tables import read_table_stream


def month_of(ts: str = "dt_receb"):
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def receipt_updates(index_stream: DataFrame) -> DataFrame:
    """Streaming per (month, company) delivery and late-delivery counts."""
    return index_stream.groupBy(month_of().alias("mes"), "cd_cvm").agg(
        F.count(F.lit(1)).alias("entregas"),
        F.sum(F.when(F.coalesce(late_flag(), F.lit(False)), 1).otherwise(0)).alias("atrasadas"),
    )


def start_receipt_counts(index_stream: DataFrame, target: str, trigger: dict | None = None):
    """Start the counting query, writing update batches to ``target/changes``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/changes/batch_id={batch_id}")

    writer = (
        receipt_updates(index_stream)
        .writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{target}/_checkpoint")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def monthly_receipts(spark: SparkSession, target: str) -> DataFrame:
    """Current counts per month from the changelog: latest value per key, then totals."""
    changes = f"{target}/changes"
    if not path_exists(spark, changes):
        return spark.createDataFrame(
            [], "mes date, entregas bigint, empresas bigint, atrasadas bigint"
        )
    log = spark.read.parquet(changes)
    latest = log.groupBy("mes", "cd_cvm").agg(
        F.max_by(F.struct("entregas", "atrasadas"), "batch_id").alias("v")
    )
    return latest.groupBy("mes").agg(
        F.sum("v.entregas").alias("entregas"),
        F.count(F.lit(1)).alias("empresas"),
        F.sum("v.atrasadas").cast("bigint").alias("atrasadas"),
    )


def filing_receipts_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the receipt stream over the filing index until caught up; return monthly counts."""
    target = target or work_path(spark, "filing_receipts_stream")
    stream = read_table_stream(spark, root, "dfp_filings")
    start_receipt_counts(stream, target).awaitTermination()
    return monthly_receipts(spark, target)
