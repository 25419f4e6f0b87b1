"""Inputs shared by the query plans.

Every plan takes a data-set folder (see :mod:`tickroute.catalog`) and builds
its result from the envelope archive and the lane settings found there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickroute.catalog import read_envelopes, read_lanes
from tickroute.lanes import Lane, lane_by_name
from tickroute.operators.records import request_bars, typed_bars, validate, with_batch
from tickroute.operators.requests import group_requests
from tickroute.schema import RECORD_KEY


def inputs(spark: SparkSession, root: str) -> tuple[DataFrame, list[Lane]]:
    return read_envelopes(spark, root), read_lanes(spark, root)


def only_lane(lanes: list[Lane], name: str) -> list[Lane]:
    return [lane_by_name(lanes, name)]


def lane_records(spark: SparkSession, root: str, lane: str | None = None):
    """Validated lane records (not yet de-duplicated) and the lanes used."""
    env, lanes = inputs(spark, root)
    if lane is not None:
        lanes = only_lane(lanes, lane)
    return validate(env, lanes), lanes


def distinct_outcomes(spark: SparkSession, root: str, lane: str | None = None, extra=()) -> DataFrame:
    """One row per distinct lane record: lane, record key, outcome and ``extra``.

    The outcome is computed map-side before the de-duplication, so the
    shuffle carries only these narrow columns.
    """
    recs, _ = lane_records(spark, root, lane)
    return recs.select("lane", *RECORD_KEY, "outcome", *extra).distinct()


def bars(spark: SparkSession, root: str, lane: str | None = None, batched: bool = True):
    """Typed ok bars of one or all lanes, with ``batch_id`` (copies kept)."""
    recs, lanes = lane_records(spark, root, lane)
    out = typed_bars(recs, lanes)
    if batched:
        out = with_batch(out, lanes)
    return out, lanes


def requests(spark: SparkSession, root: str, lane: str | None = None) -> DataFrame:
    """All requests of one or both lanes over the whole archive."""
    env, lanes = inputs(spark, root)
    if lane is not None:
        lanes = only_lane(lanes, lane)
    return group_requests(request_bars(env, lanes), lanes)
