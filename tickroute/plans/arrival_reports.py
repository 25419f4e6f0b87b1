"""What the order of arrival costs the lanes, worked out from the landing log.

Both reports follow from which slice brought each record, so no lane has to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickroute.catalog import read_table
from tickroute.functions.timebucket import HOUR_MS, batch_start_ms, epoch_ms, truncate_ms
from tickroute.lanes import TUNE
from tickroute.operators.records import lane_case, validate, with_batch
from tickroute.operators.requests import GROUP_KEY
from tickroute.plans.common import inputs, only_lane
from tickroute.schema import OUTCOME_OK, RECORD_KEY
from tickroute.sources.arrivals import with_slices


def _arrived(spark: SparkSession, root: str, lane: str | None = None):
    """Distinct lane records with outcome, batch and slice, and the lanes used."""
    env, lanes = inputs(spark, root)
    lanes = lanes if lane is None else only_lane(lanes, lane)
    checked = with_batch(validate(env, lanes), lanes)
    narrow = checked.select("lane", "batch_id", "key", *RECORD_KEY, "timestamp", "timestampType", "outcome").distinct()
    return with_slices(narrow, read_table(spark, root, "archive_slices")), lanes


def resent_requests_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per lane and hour: requests, and what sending them again cost because their
    records arrived in several slices.

    A lane that groups by record time sends a request with every slice that
    brings more of it, each time with all its bars so far.
    """
    records, lanes = _arrived(spark, root)
    brought = records.where(F.col("outcome") == OUTCOME_OK).groupBy(*GROUP_KEY, "slice").agg(F.count("*").alias("n"))
    # every later send but the first after it repeats a slice's bars once more
    later = F.row_number().over(Window.partitionBy(*GROUP_KEY).orderBy(F.desc("slice"))) - 1
    requests = brought.withColumn("later", later).groupBy(*GROUP_KEY).agg(
        F.count("*").alias("sends"), F.sum(F.col("n") * F.col("later")).alias("repeated")
    )
    interval = lane_case(lanes, lambda lane: F.lit(lane.interval_ms).cast("bigint"))
    hour = F.timestamp_millis(truncate_ms(batch_start_ms(F.col("batch_id"), interval), HOUR_MS))
    return requests.groupBy("lane", hour.alias("hour")).agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("sends") > 1).alias("n_resent"),
        F.sum(F.col("sends") - 1).alias("n_extra_sends"),
        F.sum("repeated").alias("n_repeated_bars"),
    )


def late_records_by_lane_hour(spark: SparkSession, root: str, delay_ms: int = 60_000) -> DataFrame:
    """Per hour: the tune lane's bars that came after their window had closed on
    record time, and how far behind the newest record they were.

    With one slice per micro-batch, the watermark of a slice is the newest record
    time of all slices before it less ``delay_ms``.  A bar is late if its window
    ended by then; a delay above ``max_behind_ms`` would have spared the hour.
    """
    records, (tune,) = _arrived(spark, root, TUNE)
    ms = epoch_ms(F.col("timestamp"))
    timed = F.col("timestampType") != -1
    # one row per slice, so a single ordered window holds them all
    newest = records.groupBy("slice").agg(F.max(F.when(timed, ms)).alias("newest_in")).select(
        "slice", F.max("newest_in").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("newest")
    )
    behind = F.col("newest") - batch_start_ms(F.col("batch_id") + 1, tune.interval_ms)
    late = records.where(F.col("outcome") == OUTCOME_OK).join(newest, "slice").withColumn("behind", behind).where(F.col("behind") >= delay_ms)
    return late.groupBy("lane", F.timestamp_millis(truncate_ms(ms, HOUR_MS)).alias("hour")).agg(
        F.count("*").alias("n_late"), F.max(F.when(timed, F.col("behind"))).alias("max_behind_ms")
    )
