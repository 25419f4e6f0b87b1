"""Grouping bars into requests.

A request is every ok bar of one lane, routing key and batch interval, as one
JSON array in ascending (topic, partition, offset) order.  Key spellings and
the lane's topics merge; distinct records with equal content all count.

The grouping is the only shuffle of a lane.  Copies of a broker record (same
topic, partition and offset) are identical in every column, so they fall in
the same group and are removed there, after the sort, instead of in a
separate de-duplication shuffle.  The partial ``collect_list`` runs map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickroute.functions.payload import json_array, utf8_length
from tickroute.lanes import Lane
from tickroute.operators.ordered import number_in_record_order
from tickroute.operators.records import url_expr
from tickroute.schema import RECORD_KEY

GROUP_KEY = ["lane", "batch_id", "key"]


def group_requests(bars: DataFrame, lanes: list[Lane]) -> DataFrame:
    """Requests from ``request_bars`` rows: one row per non-empty group."""
    item = F.struct(*[F.col(c) for c in RECORD_KEY], F.col("bar_json"))
    return render_requests(bars.groupBy(*GROUP_KEY).agg(F.collect_list(item).alias("items")), lanes)


def render_requests(groups: DataFrame, lanes: list[Lane], keep: Sequence[str] = ()) -> DataFrame:
    """Requests from gathered groups: lane, batch_id, key and ``items``, structs of
    record key and ``bar_json`` in any order and with copies; ``keep`` names further columns."""
    ordered = groups.withColumn("items", F.sort_array("items"))
    # copies are neighbours now, so one comparison each finds them
    first = F.filter("items", lambda x, i: (i == 0) | (x != F.get("items", i - 1)))
    return ordered.withColumn("items", first).select(
        "lane",
        "batch_id",
        "key",
        url_expr(lanes).alias("url"),
        F.size("items").cast("bigint").alias("n_records"),
        json_array(F.col("items.bar_json")).alias("body"),
        *keep,
    )


def group_positions(bars: DataFrame, group_cols=("batch_id", "key")) -> DataFrame:
    """One row per distinct bar with ``pos``, its 1-based place in the group."""
    return number_in_record_order(bars.distinct(), list(group_cols), "pos")


def request_sizes(bars: DataFrame) -> DataFrame:
    """The sizes of the requests that ``group_requests`` makes, without their bodies.

    Columns lane, batch_id, key, n_records, body_bytes and max_bar_bytes.  A
    body is ``[``, its bars joined by commas, and ``]``, so its length follows
    from theirs, and only numbers are shuffled and summed.
    """
    sized = bars.select(*GROUP_KEY, *RECORD_KEY, utf8_length(F.col("bar_json")).alias("bar_bytes")).distinct()
    return sized.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("n_records"),
        (F.sum(F.col("bar_bytes") + 1) + 1).cast("bigint").alias("body_bytes"),
        F.max("bar_bytes").alias("max_bar_bytes"),
    )
