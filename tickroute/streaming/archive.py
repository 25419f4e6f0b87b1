"""Landing the raw envelope stream into a replayable archive.

One row per broker record, laid out by topic and UTC record date, so replays
and backfills read only the folders they need.  Each micro-batch removes its
own copies, then anti-joins against the archive folders it touches (topic and
date partitions, pruned) and appends only records not yet archived: a record
landed again, a retried task or a replayed micro-batch never adds a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickroute.functions.timebucket import epoch_ms, floor_div
from tickroute.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, RECORD_KEY
from tickroute.workspace import read_written

ARCHIVE_SCHEMA = T.StructType(ENVELOPE_SCHEMA.fields + [T.StructField("record_date", T.DateType())])
DAY_MS = 86_400_000


def record_date(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp (1969-12-31 for the -1 ms "no time")."""
    return F.date_from_unix_date(floor_div(epoch_ms(ts), DAY_MS).cast("int"))


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame | None:
    return read_written(spark, archive_dir, ARCHIVE_SCHEMA)


def merge_into_archive(batch: DataFrame, archive_dir: str) -> None:
    spark = batch.sparkSession
    recs = batch.select(*ENVELOPE_COLUMNS).distinct().withColumn(
        "record_date", record_date(F.col("timestamp"))
    ).persist()
    try:
        # the (topic, date) folders one micro-batch touches: a handful of values
        touched = recs.select("topic", "record_date").distinct().collect()
        if not touched:
            return
        existing = read_archive(spark, archive_dir)
        new = recs
        if existing is not None:
            topics = sorted({r["topic"] for r in touched})
            dates = sorted({r["record_date"] for r in touched})
            have = existing.where(F.col("topic").isin(topics) & F.col("record_date").isin(dates))
            new = recs.join(have.select(*RECORD_KEY), RECORD_KEY, "left_anti")
        # few files per (topic, date) folder: small ones are written by one task,
        # large ones are split over several
        (
            new.hint("rebalance", F.col("topic"), F.col("record_date"))
            .write.mode("append")
            .partitionBy("topic", "record_date")
            .parquet(archive_dir)
        )
    finally:
        recs.unpersist()


def start_archive(source: DataFrame, archive_dir: str, checkpoint_dir: str, trigger: dict | None = None):
    return (
        source.writeStream.queryName("archive_envelopes")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, epoch: merge_into_archive(df, archive_dir))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def land(spark: SparkSession, source: DataFrame, archive_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run the landing stream over what is available and return the archive."""
    q = start_archive(source, archive_dir, checkpoint_dir)
    q.awaitTermination()
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_dir)
