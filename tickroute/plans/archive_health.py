"""Health checks of the envelope archive itself, across all topics.

These answer whether an archive or a replay is complete and clean before the
lanes read it: copies, offset gaps, positions per partition, late and
untimed records, bad bytes, oversized values, partition skew and topics that
no lane subscribes to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.catalog import read_envelopes
from tickroute.functions.text import is_wellformed_utf8
from tickroute.functions.timebucket import epoch_ms
from tickroute.operators.ordered import prior_aggregate
from tickroute.operators.records import all_topics, validate
from tickroute.plans.common import inputs
from tickroute.schema import RECORD_KEY

NO_TIMESTAMP = -1  # timestampType of a record the broker gave no time
OFFSET_BUCKET = 1 << 20  # offsets per window bucket when scanning a partition in order


def duplicate_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Broker records landed more than once, with their number of copies."""
    env = read_envelopes(spark, root)
    return (
        env.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def offset_gaps(spark: SparkSession, root: str, bucket_width: int = OFFSET_BUCKET) -> DataFrame:
    """Runs of offsets missing strictly inside each topic partition's range."""
    env = read_envelopes(spark, root)
    offsets = env.select("topic", "partition", "offset").distinct()
    prev = prior_aggregate(
        offsets, ["topic", "partition"], "offset", "offset", "prev_offset", bucket_width
    )
    return prev.where(F.col("offset") - F.col("prev_offset") > 1).select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def _timed(col: str = "timestamp"):
    return F.when(F.col("timestampType") != NO_TIMESTAMP, F.col(col))


def partition_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, distinct records and time range."""
    env = read_envelopes(spark, root)
    recs = env.select(*RECORD_KEY, "timestamp", "timestampType").distinct()
    return recs.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("n_records"),
        F.min(_timed()).alias("min_ts"),
        F.max(_timed()).alias("max_ts"),
    )


def late_messages(spark: SparkSession, root: str, min_lateness_ms: int = 1000,
                  bucket_width: int = OFFSET_BUCKET) -> DataFrame:
    """Records whose time lags an earlier record of their partition by more than a second."""
    env = read_envelopes(spark, root)
    recs = (
        env.where(F.col("timestampType") != NO_TIMESTAMP)
        .select(*RECORD_KEY, "timestamp", "timestampType")
        .distinct()
        .withColumn("ts_ms", epoch_ms(F.col("timestamp")))
    )
    prior = prior_aggregate(
        recs, ["topic", "partition"], "offset", "ts_ms", "prior_max", bucket_width
    )
    return prior.where(F.col("prior_max") - F.col("ts_ms") > min_lateness_ms).select(
        *RECORD_KEY,
        "timestamp",
        "timestampType",
        (F.col("prior_max") - F.col("ts_ms")).alias("lateness_ms"),
    )


def invalid_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Records the broker gave no timestamp (stored as -1 ms)."""
    env = read_envelopes(spark, root)
    return (
        env.where(F.col("timestampType") == NO_TIMESTAMP)
        .select(*RECORD_KEY, "timestamp")
        .distinct()
    )


def invalid_utf8_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records whose key or value bytes are not well-formed UTF-8."""
    env = read_envelopes(spark, root)
    flags = env.select(
        *RECORD_KEY,
        F.coalesce(~is_wellformed_utf8(F.col("key")), F.lit(False)).alias("bad_key_bytes"),
        F.coalesce(~is_wellformed_utf8(F.col("value")), F.lit(False)).alias("bad_value_bytes"),
    )
    return flags.where(F.col("bad_key_bytes") | F.col("bad_value_bytes")).distinct()


def partition_load_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: partitions, records and the busiest partition against the mean."""
    env = read_envelopes(spark, root)
    per_partition = (
        env.select(*RECORD_KEY).distinct()
        .groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_partition.groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("n_partitions"),
            F.sum("n").alias("n_records"),
            F.max("n").alias("max_partition_records"),
        )
        .withColumn(
            "skew",
            F.col("max_partition_records") / (F.col("n_records") / F.col("n_partitions")),
        )
    )


def unsubscribed_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records on topics that no lane reads."""
    env, lanes = inputs(spark, root)
    other = env.where(~F.col("topic").isin(all_topics(lanes)))
    recs = other.select(*RECORD_KEY, "timestamp", "timestampType").distinct()
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(_timed()).alias("first_ts"),
        F.max(_timed()).alias("last_ts"),
    )


def long_values(spark: SparkSession, root: str, limit_bytes: int = 1024) -> DataFrame:
    """Records whose value exceeds ``limit_bytes``, with lane and outcome."""
    env, lanes = inputs(spark, root)
    long = env.where(F.octet_length("value") > limit_bytes)
    lane_rows = validate(long, lanes).select(
        *RECORD_KEY, F.octet_length("value").cast("bigint").alias("value_bytes"), "lane", "outcome"
    )
    other_rows = long.where(~F.col("topic").isin(all_topics(lanes))).select(
        *RECORD_KEY,
        F.octet_length("value").cast("bigint").alias("value_bytes"),
        F.lit(None).cast("string").alias("lane"),
        F.lit(None).cast("string").alias("outcome"),
    )
    return lane_rows.unionByName(other_rows).distinct()


__all__ = [
    "duplicate_envelopes",
    "invalid_timestamps",
    "invalid_utf8_messages",
    "late_messages",
    "long_values",
    "offset_gaps",
    "partition_load_skew",
    "partition_offset_ranges",
    "unsubscribed_topic_counts",
]


# Equivalent SQL (DuckDB dialect) over the ``envelopes`` and ``lanes`` tables,
# stating the same results plainly; tests compare the plans above with them.

DUPLICATE_ENVELOPES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM envelopes GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM envelopes),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

PARTITION_OFFSET_RANGES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", timestampType FROM envelopes)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS n_records,
       min(CASE WHEN timestampType <> -1 THEN "timestamp" END) AS min_ts,
       max(CASE WHEN timestampType <> -1 THEN "timestamp" END) AS max_ts
FROM d GROUP BY topic, "partition"
"""

LATE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", timestampType
           FROM envelopes WHERE timestampType <> -1),
p AS (SELECT *, max(epoch_ms("timestamp")) OVER (
        PARTITION BY topic, "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d)
SELECT topic, "partition", "offset", "timestamp", timestampType,
       prior_max - epoch_ms("timestamp") AS lateness_ms
FROM p WHERE prior_max - epoch_ms("timestamp") > 1000
"""

INVALID_TIMESTAMPS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM envelopes WHERE timestampType = -1
"""

PARTITION_LOAD_SKEW_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM envelopes),
p AS (SELECT topic, "partition", count(*) AS n FROM d GROUP BY topic, "partition")
SELECT topic, count(*) AS n_partitions, CAST(sum(n) AS BIGINT) AS n_records,
       max(n) AS max_partition_records, max(n) / (sum(n) / count(*)) AS skew
FROM p GROUP BY topic
"""

UNSUBSCRIBED_TOPIC_COUNTS_SQL = """
WITH lt AS (SELECT DISTINCT unnest(topics) AS topic FROM lanes),
d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", timestampType FROM envelopes
      WHERE topic NOT IN (SELECT topic FROM lt))
SELECT topic, count(*) AS n_records,
       min(CASE WHEN timestampType <> -1 THEN "timestamp" END) AS first_ts,
       max(CASE WHEN timestampType <> -1 THEN "timestamp" END) AS last_ts
FROM d GROUP BY topic
"""
