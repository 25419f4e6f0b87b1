"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector to the signs of random projections, sorts by the
concatenated bits, and compares each vector with its neighbours in a bounded
window; close vectors differ in few signs and often sort next to each other.
Verified pairs of all passes are united into components.

A dense component can hold more links than the windows saw.  Its members are
therefore compared with one another once more, block by block, which gives every
member's exact number of links within the component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.catalog import read_table
from tickroute.llm.batches import column
from tickroute.llm.components import connected_components, stars
from tickroute.llm.storage import written

PROJECTIONS = 32
# vectors of one side of a comparison within a component
BLOCK = 1000


def matrix(array: pa.ListArray) -> np.ndarray:
    """Lists of equal length as unit rows in double precision."""
    rows = array.values.to_numpy(zero_copy_only=False).astype(float).reshape(len(array), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def window_links(vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray, window: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one label within ``window`` places of each other and with at least that cosine."""
    found = [(ids[:0], ids[:0])]
    for at in range(0, len(ids), window):
        own, near = slice(at, at + window), slice(at, at + 2 * window)
        i, j = np.nonzero((vectors[own] @ vectors[near].T >= least) & (labels[own, None] == labels[None, near]))
        later = (j > i) & (j <= i + window)
        found.append((ids[own][i[later]], ids[near][j[later]]))
    return tuple(map(np.concatenate, zip(*found)))


def links_of_pass(vectors: DataFrame, number: int, window: int, least: float) -> DataFrame:
    """Links (a, b) found in one sorted pass, reduced to stars in each task."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch.column(2))
                if planes is None:
                    planes = np.random.default_rng(number).normal(size=(rows.shape[1], PROJECTIONS))
                bits = (rows @ planes > 0) @ (1 << np.arange(PROJECTIONS, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bits)], names=["id", "label", "vector", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            part = [matrix(batch.column(2)), labels, batch.column(0).to_numpy(zero_copy_only=False)]
            part = part if tail is None else [np.concatenate(x) for x in zip(tail, part)]
            a, b = stars(*window_links(*part, window, least))
            tail = [x[-window:] for x in part]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    projected = vectors.mapInArrow(project, "id long, label string, vector array<double>, bits long")
    return projected.repartitionByRange("label", "bits").sortWithinPartitions("label", "bits").mapInArrow(compare, "a long, b long")


def links_per_member(members: DataFrame, least: float) -> DataFrame:
    """Columns id, links: how many vectors each member links with in its component.

    ``members`` has id, root, n (how many vectors it stands for) and vector.
    A component is cut into parts, and every pair of parts is one task's
    work, so only numbers are sent on and no task holds a large component.
    """
    parts = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    cells = (
        members.join(parts, "root")
        .select("id", "root", "n", "vector", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
        .select("id", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "n", "vector")
    )

    def count(table: pa.Table) -> pa.Table:
        vectors = matrix(table["vector"].combine_chunks())
        own, n, low, high = (table[c].to_numpy() for c in ("own", "n", "low", "high"))
        links = np.zeros(len(own), np.int64)
        for side, other in {(low[0], high[0]), (high[0], low[0])}:
            mine, theirs = np.flatnonzero(own == side), np.flatnonzero(own == other)
            near = vectors[mine] @ vectors[theirs].T >= least
            near[mine[:, None] == theirs[None, :]] = False
            links[mine] = near @ n[theirs]
        return pa.table({"id": table["id"], "links": links})

    # dealt by pair of parts: Spark would otherwise leave a whole component where the join by root put it
    dealt = cells.repartition("root", "low", "high")
    counted = dealt.groupBy("root", "low", "high").applyInArrow(count, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    least_cosine: float = 0.98,
    passes: int = 8,
    window: int = 500,
) -> DataFrame:
    """One row per row of ``df``: the id, n_links (other rows linked directly),
    component_id (the smallest id reachable by links) and kept (whether that is its own).

    Rows link if their labels are equal and not null and their cosine is at
    least ``least_cosine``.  A vector that is null, empty or zero, or holds a
    null or a number that is not finite, links with nothing.  Vectors of one
    label have equal lengths.  Rows with equal vectors and labels are compared
    as one and link with each other.  A row without an id counts as a link of
    others and has no component.  Other columns are ignored.  Ids are whole
    numbers.
    """
    rows = df.select(
        column(id_col).cast("long").alias("id"), column(label_col).cast("string").alias("label"), column(vector_col).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False))).withColumn("same", F.when(F.col("sound"), F.sha2(F.concat_ws(",", "label", F.col("vector").cast("array<string>")).cast("binary"), 256)))
    groups = written(
        rows.where("sound and id is not null").groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("vector").alias("vector")),
        "vectors",
    )
    vectors = groups.select("id", "label", "vector")
    links = links_of_pass(vectors, 0, window, least_cosine)
    for number in range(1, passes):
        links = links.union(links_of_pass(vectors, number, window, least_cosine))
    roots = written(connected_components(links), "components")
    members = groups.join(roots, groups.id == roots.node).select("id", "root", "n", "vector")
    counted = links_per_member(members, least_cosine)
    found = (
        groups.select("same", "id", "n")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .join(counted, "id", "left")
        .select("same", F.coalesce("root", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    )
    return rows.join(found, "same", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(False)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of links and its component."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
