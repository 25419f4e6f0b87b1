"""SimHash near-duplicates by anchor points.

A fingerprint has 64 bits: each is the majority of that bit over the hashes of
the text's word shingles.  Near-duplicates differ in few bits.

The anchors are a covering code: 21 blocks of three equal bits and one single
bit, so every fingerprint lies within one bit per block of its anchor, the
majority of each block.  Two fingerprints within a distance t have a point
halfway, at most t/2 (rounded up) from both.  So each fingerprint is sent to
the anchors of all points that near, and any linked pair meets at one of
them at least: about 18 of the 4 million anchors for t = 2.

Equal fingerprints travel as one.  An anchor with many fingerprints is split
into pairs of parts, so no task holds a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.catalog import read_table
from tickroute.llm.batches import column, map_texts
from tickroute.llm.components import connected_components, stars
from tickroute.llm.storage import written

SEED = 42
BITS = 64
# every third bit: the lowest bits of the 21 blocks; the last bit stands alone
BLOCKS = np.uint64(sum(1 << i for i in range(0, 63, 3)))
SINGLE = np.uint64(1 << 63)
# fingerprints of one part of an anchor; two parts are compared in a task
PART_ROWS = 1000


def fingerprint(text: bytes, shingle: int) -> int:
    """The text's 64 bits as a signed number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    slices = map(slice, (ends - lengths)[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    n = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(SEED)), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, 4096):
        counts += np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def anchors(points: np.ndarray) -> np.ndarray:
    """The majority of each block, as the code word's lowest bits."""
    second, third = points >> np.uint64(1), points >> np.uint64(2)
    return ((points & second) | (points & third) | (second & third)) & BLOCKS | points & SINGLE


def sent_to(points: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, fingerprint) for every anchor that a fingerprint is sent to."""
    reach = (max_distance + 1) // 2
    flips = [sum(1 << i for i in bits) for n in range(reach + 1) for bits in combinations(range(BITS), n)]
    near = np.sort(anchors(points[:, None] ^ np.array(flips, np.uint64)), axis=1)
    first = np.ones(near.shape, bool)
    first[:, 1:] = near[:, 1:] != near[:, :-1]
    return near[first], np.repeat(points, first.sum(axis=1))


def links_within(groups: np.ndarray, points: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of one group (equal and adjacent in ``groups``) within the distance."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    ends = np.repeat(np.r_[starts[1:], len(groups)], np.diff(np.r_[starts, len(groups)]))
    left, found, step = np.arange(len(groups)), [], 1
    while len(left := left[left + step < ends[left]]):
        near = left[np.bitwise_count(points[left] ^ points[left + step]) <= max_distance]
        found.append((near, near + step))
        step += 1
    if not found:
        return points[:0], points[:0]
    return tuple(points[np.concatenate(side)] for side in zip(*found))


def linked_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has one column of distinct 64-bit numbers.  Links of one task
    are reduced to stars, so there are about as many as fingerprints.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i in range(0, len(points), 2000):
                pairs = sent_to(points[i : i + 2000], max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pairs], names=["anchor", "point"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = points = None
        for batch in batches:
            new_cell, new_points = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            cell = new_cell if cell is None else np.concatenate([cell, new_cell])
            points = new_points if points is None else np.concatenate([points, new_points])
            whole = int(np.searchsorted(cell, cell[-1]))
            yield linked(cell[:whole], points[:whole])
            cell, points = cell[whole:], points[whole:]
        if cell is not None:
            yield linked(cell, points)

    def linked(cell: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        a, b = stars(*links_within(cell, points.view(np.uint64), max_distance)) if len(cell) else (points, points)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"])

    sent = prints.mapInArrow(send, "anchor long, point long")
    crowded = sent.groupBy("anchor").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("point"), F.coalesce("parts", F.lit(1)))
    cells = (
        sent.join(crowded, "anchor", "left")
        .select("anchor", "point", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("other"))
        .select(F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "point")
    )
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def near_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """One row per row of ``df``: the id, fingerprint (a signed 64-bit number),
    group (the smallest fingerprint reachable by links) and component_id (the
    smallest id in that group).

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer words than a shingle has is one shingle; null and empty
    texts have fingerprint 0 and link like others.  Repeated rows are each
    answered.  A row without an id gets its group's component_id, which is
    null only if no row of the group has an id.  Other columns are ignored.
    """

    def start():
        return lambda texts: ([fingerprint(t, shingle) for t in texts],)

    printed = written(map_texts(df, text_col, "fingerprint long", start, [id_col]), "fingerprints")
    smallest = printed.groupBy("fingerprint").agg(F.min(column(id_col)).alias("first_id"))
    roots = connected_components(linked_fingerprints(smallest.select("fingerprint"), max_distance))
    grouped = smallest.join(roots, smallest.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group")
    )
    grouped = grouped.join(grouped.groupBy("group").agg(F.min("first_id").alias("component_id")), "group")
    return printed.join(grouped.select("fingerprint", "group", "component_id"), "fingerprint").select(
        column(id_col), "fingerprint", "group", "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among its near-duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``df`` without near-duplicates: of each group the row with the smallest id stays.

    Rows without an id come last; rows that share an id are told apart by a
    hash of all columns, and of rows equal in every column one stays.
    """
    whole = F.xxhash64(*map(column, df.columns))
    keyed = df.withColumn("__row", F.struct(column(id_col).isNull().alias("missing"), column(id_col).alias("id"), whole.alias("hash")))
    found = near_duplicates(keyed, "__row", text_col, shingle, max_distance)
    first = found.select(F.col("component_id.id").alias("__id"), F.col("component_id.hash").alias("__hash")).distinct()
    same = (F.col("__row.hash") == F.col("__hash")) & column(id_col).eqNullSafe(F.col("__id"))
    kept = keyed.join(first, same, "left_semi")
    return kept.dropDuplicates(["__row"]).select(*map(column, df.columns))
