"""Lane records: assignment, validation and typing.

Each step is a narrow projection of built-in expressions, so everything up to
the grouping runs map-side in one codegen stage.  Both lanes are handled in
one pass: lane settings become ``CASE`` expressions on the ``lane`` column,
so one scan of the archive feeds both.

Validation outcome of a lane record, the first rule that matches:

============  ===============================================================
bad_key       key text is null or not a signed 32-bit ASCII integer (even
              when the value is empty)
dropped       the value is the empty string (a heartbeat)
null_value    the value is null (a tombstone)
bad_arity     the line does not split into exactly ``n_fields`` tokens
bad_quantity  (6-field lanes) token 6 is not a signed 32-bit ASCII integer
bad_number    one of tokens 2-5 is not a Java floating literal
ok            otherwise
============  ===============================================================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickroute.functions.payload import bar_json, endpoint_url, quoted_bar_json
from tickroute.functions.text import (
    decode_utf8,
    int32_or_null,
    is_java_double,
    java_double_or_null,
    split_tokens,
)
from tickroute.functions.timebucket import batch_id as batch_of
from tickroute.lanes import Lane
from tickroute.schema import ENVELOPE_COLUMNS, OUTCOME_DROPPED, OUTCOME_OK, RECORD_KEY


def all_topics(lanes: list[Lane]) -> list[str]:
    return sorted({t for lane in lanes for t in lane.topics})


def lane_case(lanes: list[Lane], value_of, lane_col: Column | None = None) -> Column:
    """``CASE lane WHEN ... THEN value_of(lane) END`` over the configured lanes."""
    lane_col = F.col("lane") if lane_col is None else lane_col
    expr = None
    for lane in lanes:
        v = value_of(lane)
        v = v if isinstance(v, Column) else F.lit(v)
        expr = F.when(lane_col == lane.name, v) if expr is None else expr.when(lane_col == lane.name, v)
    return expr


def lane_of_topic(lanes: list[Lane]) -> Column:
    """The lane whose topic list holds the record's topic exactly, else null."""
    expr = None
    for lane in lanes:
        cond = F.col("topic").isin(list(lane.topics))
        expr = F.when(cond, F.lit(lane.name)) if expr is None else expr.when(cond, F.lit(lane.name))
    return expr


def assign_lanes(envelopes: DataFrame, lanes: list[Lane]) -> DataFrame:
    """Keep the records of the lanes' topics and tag each with its lane.

    The topic filter is a plain ``IN`` list, so a parquet scan pushes it down.
    """
    return envelopes.where(F.col("topic").isin(all_topics(lanes))).withColumn(
        "lane", lane_of_topic(lanes)
    )


def keyed_lines(records: DataFrame) -> DataFrame:
    """Add ``key_text``, ``value_text``, the integer ``key`` and the ``line``.

    The envelope's raw key bytes stay available as ``key_bytes``
    (see :func:`envelope_of`).
    """
    return (
        records.withColumn("key_bytes", F.col("key"))
        .withColumn("key_text", decode_utf8(F.col("key")))
        .withColumn("value_text", decode_utf8(F.col("value")))
        .withColumn("key", int32_or_null(F.col("key_text")))
        .withColumn("line", F.col("value_text"))
    )


def envelope_of(validated: DataFrame) -> list[Column]:
    """The unchanged envelope columns of validated records (raw key bytes as ``key``)."""
    return [F.col("key_bytes").alias("key")] + [F.col(c) for c in ENVELOPE_COLUMNS if c != "key"]


def split_lines(records: DataFrame, lanes: list[Lane]) -> DataFrame:
    """Add ``tokens`` (the line split on the lane's separator) and ``n_tokens``.

    The tokens are produced by a generator (one row in, one row out), so
    that a later filter on anything derived from them (the outcome, a price)
    is evaluated on the computed array.  Through a plain projection the
    optimizer would substitute the whole decode-and-split expression into
    every use in the pushed-down filter and split each line many times.
    """
    seps = {lane.separator for lane in lanes}
    if len(seps) == 1:
        tokens = split_tokens(F.col("line"), seps.pop())
    else:
        tokens = lane_case(lanes, lambda lane: split_tokens(F.col("line"), lane.separator))
    return records.select("*", F.inline(F.array(F.struct(tokens.alias("tokens"))))).withColumn(
        "n_tokens", F.size("tokens")
    )


def _token(i: int) -> Column:
    return F.get(F.col("tokens"), i)


def outcome_expr(lanes: list[Lane]) -> Column:
    """The validation outcome (see the module docstring)."""
    n_fields = lane_case(lanes, lambda lane: lane.n_fields)
    has_quantity = lane_case(lanes, lambda lane: lane.has_quantity)
    quantity_ok = int32_or_null(_token(5)).isNotNull()
    prices_ok = is_java_double(_token(1))
    for i in (2, 3, 4):
        prices_ok = prices_ok & is_java_double(_token(i))
    return (
        F.when(F.col("key").isNull(), F.lit("bad_key"))
        .when(F.col("value_text") == "", F.lit(OUTCOME_DROPPED))
        .when(F.col("value_text").isNull(), F.lit("null_value"))
        .when(F.col("n_tokens") != n_fields, F.lit("bad_arity"))
        .when(has_quantity & ~quantity_ok, F.lit("bad_quantity"))
        .when(~prices_ok, F.lit("bad_number"))
        .otherwise(F.lit(OUTCOME_OK))
    )


def validate(envelopes: DataFrame, lanes: list[Lane]) -> DataFrame:
    """Lane records with their decoded text, key, tokens and ``outcome``.

    Keeps every envelope column, so rejects can be written unchanged.
    """
    recs = keyed_lines(assign_lanes(envelopes, lanes))
    recs = split_lines(recs, lanes)
    return recs.withColumn("outcome", outcome_expr(lanes))


def typed_bars(validated: DataFrame, lanes: list[Lane], only_ok: bool = True) -> DataFrame:
    """The ok records typed into bars: ``date, quantity, open, high, low, close``.

    ``quantity`` is null on lanes without one.  No price or range check is
    made: high may be below low and quantity may be negative.  With
    ``only_ok=False`` every record is kept and the bar columns are
    meaningful only where the outcome is ok.
    """
    has_quantity = lane_case(lanes, lambda lane: lane.has_quantity)
    if only_ok:
        validated = validated.where(F.col("outcome") == OUTCOME_OK)
    return (
        validated.withColumn("date", _token(0))
        .withColumn("quantity", F.when(has_quantity, int32_or_null(_token(5))))
        .withColumn("open", java_double_or_null(_token(1)))
        .withColumn("high", java_double_or_null(_token(2)))
        .withColumn("low", java_double_or_null(_token(3)))
        .withColumn("close", java_double_or_null(_token(4)))
    )


def with_batch(df: DataFrame, lanes: list[Lane]) -> DataFrame:
    """Add ``batch_id``: the index of the lane interval holding the timestamp."""
    interval = lane_case(lanes, lambda lane: F.lit(lane.interval_ms).cast("bigint"))
    return df.withColumn("batch_id", batch_of(F.col("timestamp"), interval))


def with_bar_json(bars: DataFrame, lanes: list[Lane]) -> DataFrame:
    """Add ``bar_json``, the bar as a compact JSON object in its lane's field order."""
    return bars.withColumn(
        "bar_json", lane_case(lanes, lambda lane: bar_json(lane.has_quantity))
    )


def with_quoted_json(bars: DataFrame, lanes: list[Lane]) -> DataFrame:
    """Add ``json``, the bar model's own quoted-text rendering."""
    return bars.withColumn(
        "json", lane_case(lanes, lambda lane: quoted_bar_json(lane.has_quantity))
    )


def url_expr(lanes: list[Lane], key: Column | None = None) -> Column:
    key = F.col("key") if key is None else key
    return lane_case(lanes, lambda lane: endpoint_url(lane.host_prefix, lane.port, lane.path, key))


def request_bars(envelopes: DataFrame, lanes: list[Lane]) -> DataFrame:
    """Ok bars reduced to what a request needs: lane, batch, key, order and JSON."""
    bars = with_bar_json(with_batch(typed_bars(validate(envelopes, lanes), lanes), lanes), lanes)
    return bars.select("lane", "batch_id", "key", *RECORD_KEY, "bar_json")


def outcomes_with_bars(envelopes: DataFrame, lanes: list[Lane], keep: Sequence[str] = ()) -> DataFrame:
    """Every lane record's ``outcome`` with only what a lane writes of it, to be held and read several times.

    An ok record has its ``bar_json``; a malformed one has its raw bytes, for
    :func:`envelope_of`.  The decoded text and the tokens, which repeat the value
    several times over, are left out.  ``keep`` names further columns.
    """
    bars = with_bar_json(typed_bars(validate(envelopes, lanes), lanes, only_ok=False), lanes)
    malformed = ~F.col("outcome").isin(OUTCOME_OK, OUTCOME_DROPPED)
    return bars.select(
        "lane", "key", *RECORD_KEY, "timestamp", "timestampType", "outcome",
        F.when(F.col("outcome") == OUTCOME_OK, F.col("bar_json")).alias("bar_json"),
        F.when(malformed, F.col("key_bytes")).alias("key_bytes"),
        F.when(malformed, F.col("value")).alias("value"),
        *keep,
    )
