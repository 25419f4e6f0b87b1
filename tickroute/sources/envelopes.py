"""Envelope sources: the live broker stream and replays of the archive.

Every source yields the broker's envelope columns (``key, value, topic,
partition, offset, timestamp, timestampType``).  A lane selects its topics by
exact, case-sensitive name; the topic list goes into the scan so that parquet
replays push it down as an ``IN`` filter and Kafka subscribes only to it.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.functions.text import decode_utf8
from tickroute.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from tickroute.workspace import read_written

# Largest start-offset map (one row per topic partition) that is broadcast.
MAX_BROADCAST_PARTITIONS = 100_000


def replay_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  schema=ENVELOPE_SCHEMA) -> DataFrame:
    """Stream the parquet files under ``path`` as envelopes, oldest file first.

    ``path`` may be a folder of parquet files (new files are picked up as
    they land) or a single file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, path))


def capped_replay(envelopes: DataFrame, folder: str, max_records: int, consumers: int = 1) -> list[DataFrame]:
    """Stream a table with at most ``max_records`` records in each micro-batch.

    The records are written to ``folder`` once, in files of that size at most, and
    a stream admits one file at a time.  The files are shared out over up to
    ``consumers`` streams, which can run side by side; an empty table has none.  On
    Kafka, ``maxOffsetsPerTrigger`` does the same for the topics of each stream.
    """
    spark = envelopes.sparkSession
    shared = envelopes.select(*ENVELOPE_COLUMNS, F.pmod(F.spark_partition_id(), F.lit(int(consumers))).alias("consumer"))
    shared.write.partitionBy("consumer").option("maxRecordsPerFile", int(max_records)).parquet(folder)
    written = read_written(spark, folder)
    used = [] if written is None else sorted(r["consumer"] for r in written.select("consumer").distinct().collect())
    return [replay_stream(spark, f"{folder}/consumer={i}", max_files_per_trigger=1) for i in used]


def _stream_path(spark: SparkSession, path: str) -> str:
    """The file stream source lists folders; a single file is given as a glob
    that matches only itself.  Spark's own file system is asked, so that the path
    may lie in any store."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(at) and files.getFileStatus(at).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics,
    starting_offsets: str | dict = "latest",
    max_offsets_per_trigger: int | None = None,
    extra_options: dict | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Subscribe to ``topics`` on a Kafka cluster.

    By default a fresh start begins at the newest offsets and skips the
    backlog; a checkpoint then carries the positions across restarts.
    ``max_offsets_per_trigger`` caps a micro-batch, which splits a hot key's
    backlog over several smaller requests.  If the broker has already deleted
    records that the lane has not read, the query fails; without
    ``fail_on_data_loss`` it goes on after them.  Needs the Kafka connector on the
    classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets if isinstance(starting_offsets, str)
                else kafka_offsets_json(starting_offsets))
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def kafka_offsets_json(start_offsets: dict) -> str:
    """``{(topic, partition): offset}`` as Kafka's ``startingOffsets`` JSON."""
    out: dict[str, dict[str, int]] = {}
    for (topic, partition), offset in start_offsets.items():
        out.setdefault(topic, {})[str(int(partition))] = int(offset)
    return json.dumps(out, sort_keys=True)


def select_topics(envelopes: DataFrame, topics) -> DataFrame:
    """Records whose topic equals one of ``topics`` exactly (an implicit union)."""
    return envelopes.where(F.col("topic").isin(list(topics)))


def require_timestamps(envelopes: DataFrame) -> DataFrame:
    """Fail the query on a record without a timestamp.

    Windowing would silently drop such a row, so it is refused instead.  The
    check is the row filter itself, so it cannot be pruned away.
    """
    return envelopes.where(
        F.when(
            F.col("timestamp").isNull(),
            F.raise_error(F.concat(F.lit("envelope without timestamp: "),
                                   F.col("topic"), F.lit("/"),
                                   F.col("partition").cast("string"), F.lit("@"),
                                   F.col("offset").cast("string"))),
        ).otherwise(F.lit(True))
    )


def distinct_records(envelopes: DataFrame) -> DataFrame:
    """One row per broker record: copies share topic, partition and offset
    and are identical in every column."""
    return envelopes.distinct()


def decode_messages(envelopes: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text``, the UTF-8 decoding of key and value."""
    return envelopes.withColumn("key_text", decode_utf8(F.col("key"))).withColumn(
        "value_text", decode_utf8(F.col("value"))
    )


def start_from_offsets(envelopes: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep records at or after the start offset of their topic partition.

    ``start_offsets`` has ``topic, partition, start_offset``; a partition
    with no row contributes nothing (it starts at its end).  The map holds one
    row per topic partition, so it is broadcast after a size check, with a
    shuffle join beyond it.
    """
    starts = start_offsets.select("topic", "partition", "start_offset")
    n = starts.count()
    if n <= MAX_BROADCAST_PARTITIONS:
        starts = F.broadcast(starts)
    return (
        envelopes.join(starts, ["topic", "partition"], "inner")
        .where(F.col("offset") >= F.col("start_offset"))
        .drop("start_offset")
    )


def utc_ms(instant) -> int:
    """Epoch milliseconds of an instant given as ISO text (UTC unless it says
    otherwise), a datetime, or a number of milliseconds."""
    if isinstance(instant, (int, float)):
        return int(instant)
    dt = instant if isinstance(instant, datetime) else datetime.fromisoformat(str(instant))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp() * 1000)


def first_offsets_at_or_after(envelopes: DataFrame, instant) -> DataFrame:
    """Per topic partition, the smallest offset whose record time is at or after
    ``instant``: the positions a restart at that instant begins from."""
    return (
        envelopes.where(F.unix_millis(F.col("timestamp")) >= F.lit(utc_ms(instant)))
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("start_offset"))
    )
