"""Input-quality and traffic monitors over the lane records.

Outcome counts and reject reasons show which producers send malformed data;
key spellings, coverage, consistency flags and silences show what the lanes
pass on unchecked; key rankings, fan-out and input rates size the hosts and
intervals.  Every count is over distinct broker records: the narrow columns
needed are projected before the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickroute.functions.timebucket import HOUR_MS, MINUTE_MS, batch_start_ms, epoch_ms, floor_div, truncate_ms
from tickroute.operators.records import lane_case, typed_bars, with_batch
from tickroute.plans.common import lane_records
from tickroute.schema import OUTCOME_DROPPED, OUTCOME_OK, RECORD_KEY

NO_TIMESTAMP = -1
SKETCH_ITEMS = 10_000


def lane_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lane records per lane and validation outcome."""
    recs, _ = lane_records(spark, root)
    return (
        recs.select("lane", *RECORD_KEY, "outcome")
        .distinct()
        .groupBy("lane", "outcome")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def reject_reasons_by_topic_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per topic, UTC hour of their timestamp and reason."""
    recs, _ = lane_records(spark, root)
    bad = recs.where(~F.col("outcome").isin(OUTCOME_OK, OUTCOME_DROPPED))
    return (
        bad.select(*RECORD_KEY, "timestamp", F.col("outcome").alias("reason"))
        .distinct()
        .withColumn("hour", F.timestamp_millis(truncate_ms(epoch_ms(F.col("timestamp")), HOUR_MS)))
        .groupBy("topic", "hour", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def key_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Routing keys spelled in more than one valid way, with each spelling's count."""
    recs, _ = lane_records(spark, root)
    spelled = (
        recs.where(F.col("key").isNotNull())
        .select(*RECORD_KEY, "key", F.col("key_text").alias("spelling"))
        .distinct()
        .groupBy("key", "spelling")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("key")
    return (
        spelled.withColumn("n_spellings", F.count(F.lit(1)).over(w))
        .where(F.col("n_spellings") > 1)
        .drop("n_spellings")
    )


def _ok_bars(spark: SparkSession, root: str, cols, lane: str | None = None, batched: bool = False):
    recs, lanes = lane_records(spark, root, lane)
    bars = typed_bars(recs, lanes)
    if batched:
        bars = with_batch(bars, lanes)
    return bars.select("lane", *RECORD_KEY, *cols).distinct(), lanes


def lane_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Ok bars per routing key on each lane (0 where a lane has none)."""
    bars, _ = _ok_bars(spark, root, ["key"])
    return bars.groupBy("key").agg(
        F.count(F.when(F.col("lane") == "predict", 1)).alias("predict_bars"),
        F.count(F.when(F.col("lane") == "tune", 1)).alias("tune_bars"),
    )


def bar_consistency_report(spark: SparkSession, root: str) -> DataFrame:
    """Ok bars breaking a plausibility rule, one row per bar and rule.

    Comparisons involving NaN are false (IEEE), unlike Spark's ordering in
    which NaN is the largest value, so each comparison is guarded.
    """
    bars, _ = _ok_bars(spark, root, ["key", "quantity", "open", "high", "low", "close"])
    prices = ["open", "high", "low", "close"]

    def lt(a: str, b: str):
        return ~F.isnan(a) & ~F.isnan(b) & (F.col(a) < F.col(b))

    def gt(a: str, b: str):
        return ~F.isnan(a) & ~F.isnan(b) & (F.col(a) > F.col(b))

    not_finite = F.lit(False)
    negative = F.lit(False)
    for p in prices:
        not_finite = not_finite | F.isnan(p) | (F.abs(F.col(p)) == float("inf"))
        negative = negative | (~F.isnan(p) & (F.col(p) < 0))
    rules = [
        ("not_finite", not_finite),
        ("high_below_low", lt("high", "low")),
        ("open_outside", lt("open", "low") | gt("open", "high")),
        ("close_outside", lt("close", "low") | gt("close", "high")),
        ("negative_price", negative),
        ("negative_quantity", F.coalesce(F.col("quantity") < 0, F.lit(False))),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return bars.select("lane", *RECORD_KEY, "key", F.explode(broken).alias("rule"))


def stale_keys(spark: SparkSession, root: str, max_gap_ms: int = 900_000) -> DataFrame:
    """Silences longer than ``max_gap_ms`` between a key's consecutive ok bars per lane.

    No such silence fits in a span of ``max_gap_ms``, so the first and last bar
    of each span are enough; copies of a record change neither.
    """
    recs, lanes = lane_records(spark, root)
    bars = typed_bars(recs, lanes).where(F.col("timestampType") != NO_TIMESTAMP)
    timed = bars.select("lane", "key", epoch_ms(F.col("timestamp")).alias("ts_ms"))
    spans = timed.groupBy("lane", "key", floor_div(F.col("ts_ms"), max_gap_ms).alias("span")).agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
    )
    before = F.lag("last_ms").over(Window.partitionBy("lane", "key").orderBy("span"))
    gaps = spans.withColumn("prev_ms", before).where(F.col("first_ms") - F.col("prev_ms") > max_gap_ms)
    return gaps.select(
        "lane",
        "key",
        F.timestamp_millis("prev_ms").alias("gap_start"),
        F.timestamp_millis("first_ms").alias("gap_end"),
        (F.col("first_ms") - F.col("prev_ms")).alias("gap_ms"),
    )


def top_keys_by_bars(spark: SparkSession, root: str, top_n: int = 20) -> DataFrame:
    """The ``top_n`` keys with the most ok bars per lane, with their share."""
    bars, _ = _ok_bars(spark, root, ["key"])
    per_key = bars.groupBy("lane", "key").agg(F.count(F.lit(1)).alias("n_bars"))
    totals = per_key.groupBy("lane").agg(F.sum("n_bars").alias("lane_bars"))
    ranked = per_key.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("lane").orderBy(F.desc("n_bars"), F.asc("key"))).cast("int"),
    ).where(F.col("rank") <= top_n)
    return ranked.join(totals, "lane").select(
        "lane", "rank", "key", "n_bars", (F.col("n_bars") / F.col("lane_bars")).alias("share")
    )


def _batch_minute(lanes):
    start = batch_start_ms(F.col("batch_id"), lane_case(lanes, lambda lane: F.lit(lane.interval_ms).cast("bigint")))
    return F.timestamp_millis(truncate_ms(start, MINUTE_MS))


def peak_input_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per lane and minute: records received and the busiest single batch."""
    recs, lanes = lane_records(spark, root)
    per_batch = (
        with_batch(recs, lanes)
        .select("lane", *RECORD_KEY, "batch_id")
        .distinct()
        .groupBy("lane", "batch_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("minute", _batch_minute(lanes))
    )
    peak = F.max(F.struct(F.col("n"), (-F.col("batch_id")).alias("neg_batch")))
    return (
        per_batch.groupBy("lane", "minute")
        .agg(F.sum("n").alias("n_records"), peak.alias("peak"))
        .select(
            "lane",
            "minute",
            "n_records",
            F.col("peak.n").alias("peak_batch_records"),
            (-F.col("peak.neg_batch")).alias("peak_batch_id"),
        )
    )


def approx_distinct_keys_per_minute(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct routing keys with ok bars per lane and minute.

    Copies of a record carry the same key, so no de-duplication is needed;
    the HyperLogLog++ sketches merge map-side.
    """
    recs, lanes = lane_records(spark, root)
    bars = with_batch(typed_bars(recs, lanes), lanes).withColumn("minute", _batch_minute(lanes))
    return bars.groupBy("lane", "minute").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys")
    )


def approx_heavy_keys_per_hour(spark: SparkSession, root: str, min_share: float = 0.05) -> DataFrame:
    """Keys that carry about ``min_share`` of a lane's ok bars in an hour, or more.

    A frequency sketch per lane and hour stands for the counts of all keys.
    Sketches merge before the shuffle and hold at most ``SKETCH_ITEMS`` keys
    however many there are.  A sketch that is full is off by a few
    ten-thousandths of the hour's bars, so no key at ``min_share`` is missed and
    none below four fifths of it is listed.
    """
    bars, lanes = _ok_bars(spark, root, ["key", "batch_id"], batched=True)
    start = batch_start_ms(F.col("batch_id"), lane_case(lanes, lambda lane: F.lit(lane.interval_ms).cast("bigint")))
    listed = 0.9 * min_share
    hourly = bars.groupBy("lane", F.timestamp_millis(truncate_ms(start, HOUR_MS)).alias("hour")).agg(
        F.expr(f"approx_top_k(key, {int(1 / listed) + 1}, {SKETCH_ITEMS})").alias("top"), F.count("*").alias("total")
    )
    return (
        hourly.select("lane", "hour", "total", F.inline("top"))
        .select("lane", "hour", F.col("item").alias("key"), (F.col("count") / F.col("total")).alias("est_share"))
        .where(F.col("est_share") >= listed)
    )
