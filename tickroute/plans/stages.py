"""Each stage of a lane as its own query over the archive.

These expose the intermediate tables of the lane pipeline (sources, decoding,
keying, splitting, validation, typing, batching, grouping, rendering and
routing), one row per distinct broker record or per group, so every stage can
be inspected and tested on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.functions.timebucket import batch_start_ms
from tickroute.lanes import PREDICT, TUNE
from tickroute.operators.records import (
    assign_lanes,
    envelope_of,
    keyed_lines as keyed,
    split_lines as split,
    url_expr,
    with_quoted_json,
)
from tickroute.operators.requests import group_positions, group_requests
from tickroute.plans.common import bars, inputs, lane_records, only_lane
from tickroute.schema import ENVELOPE_COLUMNS, OUTCOME_DROPPED, OUTCOME_OK, RECORD_KEY
from tickroute.sources import (
    decode_messages as decode,
    distinct_records,
    first_offsets_at_or_after,
    require_timestamps,
    select_topics,
    start_from_offsets,
)

# ---------------------------------------------------------------- sources


def _lane_source(spark: SparkSession, root: str, lane: str) -> DataFrame:
    env, lanes = inputs(spark, root)
    (cfg,) = only_lane(lanes, lane)
    src = require_timestamps(select_topics(env, cfg.topics))
    return distinct_records(src).select(*ENVELOPE_COLUMNS)


def source_predict_topics(spark: SparkSession, root: str) -> DataFrame:
    """The predict lane's topics as one source, one row per broker record."""
    return _lane_source(spark, root, PREDICT)


def source_tune_topics(spark: SparkSession, root: str) -> DataFrame:
    """The tune lane's topics as one source, one row per broker record."""
    return _lane_source(spark, root, TUNE)


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Key and value bytes of every record decoded as UTF-8 text."""
    env, _ = inputs(spark, root)
    return decode(distinct_records(env.select(*RECORD_KEY, "key", "value"))).select(
        *RECORD_KEY, "key_text", "value_text"
    )


RESTART_INSTANT = "2026-03-02 10:00:00"


def source_start_position(spark: SparkSession, root: str, start_at: str = RESTART_INSTANT) -> DataFrame:
    """Lane records from per-partition start offsets.

    Each topic partition of both lanes starts at its first offset whose
    record time is at or after ``start_at``; partitions with no such record
    start at their end and contribute nothing.
    """
    env, lanes = inputs(spark, root)
    lane_env = assign_lanes(env.select(*RECORD_KEY, "timestamp"), lanes)
    starts = first_offsets_at_or_after(lane_env, start_at)
    return (
        start_from_offsets(lane_env, starts)
        .select("lane", *RECORD_KEY)
        .distinct()
    )


# ---------------------------------------------------------- record stages


def _distinct_lane_records(spark: SparkSession, root: str, cols, lane: str | None = None) -> DataFrame:
    recs, _ = lane_records(spark, root, lane)
    return recs.select(*cols).distinct()


def keyed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each lane record as its integer routing key and its value line."""
    return _distinct_lane_records(spark, root, ["lane", *RECORD_KEY, "key", "line"])


def drop_empty_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lane records without the empty-string values (blank and null pass)."""
    return keyed_lines(spark, root).where(~F.col("line").eqNullSafe(""))


def split_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-null, non-empty lines split on the separator into tokens.

    Copies are removed before the lines are split: the tokens of a line take
    several times its room, and the removal of copies holds whole rows.
    """
    env, lanes = inputs(spark, root)
    lines = keyed(assign_lanes(env, lanes)).where(F.col("line") != "")
    once = lines.select("lane", *RECORD_KEY, "key", "line").distinct()
    return split(once, lanes).drop("line")


def reject_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Validation outcome of every lane record: ok, dropped or a reject reason."""
    return _distinct_lane_records(spark, root, ["lane", *RECORD_KEY, "outcome"])


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lane records with their envelope unchanged, lane and reason."""
    recs, _ = lane_records(spark, root)
    bad = recs.where(~F.col("outcome").isin(OUTCOME_OK, OUTCOME_DROPPED))
    return (
        bad.select(*envelope_of(bad), "lane", F.col("outcome").alias("reason"))
        .distinct()
    )


def _parse(spark: SparkSession, root: str, lane: str) -> DataFrame:
    b, _ = bars(spark, root, lane, batched=False)
    cols = [*RECORD_KEY, "key", "date"]
    if lane == TUNE:
        cols.append("quantity")
    cols += ["open", "high", "low", "close"]
    return b.select(*cols).distinct()


def parse_predict_bars(spark: SparkSession, root: str) -> DataFrame:
    """Ok predict records typed into bars of date and four prices."""
    return _parse(spark, root, PREDICT)


def parse_tune_bars(spark: SparkSession, root: str) -> DataFrame:
    """Ok tune records typed into bars of date, quantity and four prices."""
    return _parse(spark, root, TUNE)


# ------------------------------------------------------ batching, grouping


def _buckets(spark: SparkSession, root: str, lane: str) -> DataFrame:
    recs, lanes = lane_records(spark, root, lane)
    (cfg,) = lanes
    from tickroute.functions.timebucket import batch_id

    b = recs.select(*RECORD_KEY, batch_id(F.col("timestamp"), cfg.interval_ms).alias("batch_id"))
    start = batch_start_ms(F.col("batch_id"), cfg.interval_ms)
    return b.distinct().select(
        *RECORD_KEY,
        "batch_id",
        F.timestamp_millis(start).alias("window_start"),
        F.timestamp_millis(start + F.lit(cfg.interval_ms)).alias("window_end"),
    )


def micro_batch_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Each predict record's 1 s arrival interval, which decides its request."""
    return _buckets(spark, root, PREDICT)


def tumbling_window(spark: SparkSession, root: str) -> DataFrame:
    """Each tune record's non-overlapping 4 s window."""
    return _buckets(spark, root, TUNE)


def _group_bars(spark: SparkSession, root: str, lane: str) -> DataFrame:
    b, _ = bars(spark, root, lane)
    fields = ["date"] + (["quantity"] if lane == TUNE else []) + ["open", "high", "low", "close"]
    pos = group_positions(b.select("batch_id", "key", *RECORD_KEY, *fields))
    return pos.select("batch_id", "key", "pos", *fields)


def group_predict_bars(spark: SparkSession, root: str) -> DataFrame:
    """Each key's predict bars per 1 s batch, one row per bar with its position."""
    return _group_bars(spark, root, PREDICT)


def group_tune_bars(spark: SparkSession, root: str) -> DataFrame:
    """Each key's tune bars per 4 s window, one row per bar with its position."""
    return _group_bars(spark, root, TUNE)


def _payloads(spark: SparkSession, root: str, lane: str) -> DataFrame:
    env, lanes = inputs(spark, root)
    lanes = only_lane(lanes, lane)
    from tickroute.operators.records import request_bars

    return group_requests(request_bars(env, lanes), lanes).select("batch_id", "key", "body")


def predict_payload_json(spark: SparkSession, root: str) -> DataFrame:
    """Each predict group rendered as a compact JSON array of bars."""
    return _payloads(spark, root, PREDICT)


def tune_payload_json(spark: SparkSession, root: str) -> DataFrame:
    """Each tune group rendered as a compact JSON array, quantity second."""
    return _payloads(spark, root, TUNE)


def _quoted(spark: SparkSession, root: str, lane: str) -> DataFrame:
    b, lanes = bars(spark, root, lane, batched=False)
    return with_quoted_json(b, lanes).select(*RECORD_KEY, "json").distinct()


def predict_bar_quoted_json(spark: SparkSession, root: str) -> DataFrame:
    """Each predict bar in the bar model's quoted-text form."""
    return _quoted(spark, root, PREDICT)


def tune_bar_quoted_json(spark: SparkSession, root: str) -> DataFrame:
    """Each tune bar in the bar model's quoted-text form."""
    return _quoted(spark, root, TUNE)


def _endpoints(spark: SparkSession, root: str, lane: str) -> DataFrame:
    b, lanes = bars(spark, root, lane, batched=False)
    keys = b.select("lane", "key").distinct()
    return keys.select("key", url_expr(lanes).alias("url"))


def predict_endpoint(spark: SparkSession, root: str) -> DataFrame:
    """The predict URL of every routing key with an ok bar."""
    return _endpoints(spark, root, PREDICT)


def tune_endpoint(spark: SparkSession, root: str) -> DataFrame:
    """The tune URL of every routing key with an ok bar."""
    return _endpoints(spark, root, TUNE)


# Equivalent SQL (DuckDB dialect) over ``envelopes`` and ``lanes`` for the
# stages that need no text decoding; tests compare the plans with them.

SOURCE_PREDICT_TOPICS_SQL = """
SELECT DISTINCT * FROM envelopes
WHERE topic IN (SELECT unnest(topics) FROM lanes WHERE lane = 'predict')
"""

SOURCE_TUNE_TOPICS_SQL = """
SELECT DISTINCT * FROM envelopes
WHERE topic IN (SELECT unnest(topics) FROM lanes WHERE lane = 'tune')
"""


def _bucket_sql(lane: str) -> str:
    return f"""
WITH iv AS (SELECT interval_ms FROM lanes WHERE lane = '{lane}'),
d AS (SELECT DISTINCT topic, "partition", "offset", epoch_ms("timestamp") AS ms FROM envelopes
      WHERE topic IN (SELECT unnest(topics) FROM lanes WHERE lane = '{lane}')),
b AS (SELECT topic, "partition", "offset",
             CAST(floor(ms / (SELECT interval_ms FROM iv)) AS BIGINT) AS batch_id FROM d)
SELECT topic, "partition", "offset", batch_id,
       epoch_ms(batch_id * (SELECT interval_ms FROM iv)) AS window_start,
       epoch_ms((batch_id + 1) * (SELECT interval_ms FROM iv)) AS window_end
FROM b
"""


MICRO_BATCH_BUCKETS_SQL = _bucket_sql("predict")
TUMBLING_WINDOW_SQL = _bucket_sql("tune")

SOURCE_START_POSITION_SQL = """
WITH lt AS (SELECT lane, unnest(topics) AS topic FROM lanes),
d AS (SELECT DISTINCT lt.lane, e.topic, e."partition", e."offset", e."timestamp"
      FROM envelopes e JOIN lt ON e.topic = lt.topic),
s AS (SELECT topic, "partition", min("offset") AS start_offset FROM d
      WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 10:00:00+00' GROUP BY topic, "partition")
SELECT d.lane, d.topic, d."partition", d."offset"
FROM d JOIN s ON d.topic = s.topic AND d."partition" = s."partition"
WHERE d."offset" >= s.start_offset
"""
