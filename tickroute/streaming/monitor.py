"""A streaming monitor beside the lanes: validation outcomes per minute.

Counts distinct lane records per (lane, minute of record time, outcome) as
micro-batches complete.  Late records count in their own minute and are never
discarded, so nothing is dropped by a watermark.  Instead, each micro-batch
anti-joins its records against the record keys already counted in the hours
it touches (partition-pruned), appends the new keys, and writes its counts
as that epoch's partition; the table is the sum over epochs.  A replayed
epoch rewrites its own partitions and ignores its own earlier keys, so a
restart never counts a record twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.functions.timebucket import HOUR_MS, MINUTE_MS, epoch_ms, truncate_ms
from tickroute.lanes import Lane
from tickroute.operators.records import validate
from tickroute.schema import RECORD_KEY
from tickroute.workspace import read_written


def _write_epoch(df: DataFrame, path: str, epoch_id: int, partition_cols=()) -> None:
    (
        df.withColumn("epoch", F.lit(int(epoch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, "epoch")
        .parquet(path)
    )


class OutcomeMonitor:
    def __init__(self, lanes: list[Lane], out_dir: str):
        self.lanes = lanes
        self.out_dir = out_dir

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        ms = epoch_ms(F.col("timestamp"))
        recs = (
            validate(batch, self.lanes)
            .select("lane", *RECORD_KEY, "outcome",
                    truncate_ms(ms, MINUTE_MS).alias("minute_ms"),
                    truncate_ms(ms, HOUR_MS).alias("hour_ms"))
            .distinct()
            .persist()
        )
        try:
            # the hours one micro-batch spans: a handful of values
            hours = [r[0] for r in recs.select("hour_ms").distinct().collect()]
            if not hours:
                return
            seen_path = f"{self.out_dir}/seen"
            new = recs
            seen = read_written(spark, seen_path)
            if seen is not None:
                earlier = seen.where(F.col("hour_ms").isin(hours) & (F.col("epoch") < epoch_id))
                new = recs.join(earlier.select(*RECORD_KEY), RECORD_KEY, "left_anti")
            new = new.persist()
            _write_epoch(new.select(*RECORD_KEY, "hour_ms"), seen_path, epoch_id, ["hour_ms"])
            counts = new.groupBy("lane", "minute_ms", "outcome").agg(F.count(F.lit(1)).alias("n"))
            _write_epoch(counts, f"{self.out_dir}/counts", epoch_id)
            new.unpersist()
        finally:
            recs.unpersist()

    def start(self, source: DataFrame, checkpoint_dir: str, trigger: dict | None = None):
        return (
            source.writeStream.queryName("outcome_monitor")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(self.process)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """The per-minute outcome counts so far."""
        counts = spark.read.parquet(f"{self.out_dir}/counts")
        return counts.groupBy("lane", "minute_ms", "outcome").agg(F.sum("n").alias("n")).select(
            "lane", F.timestamp_millis("minute_ms").alias("minute"), "outcome", "n"
        )
