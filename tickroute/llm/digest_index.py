"""Exact duplicates by a persistent index of text digests.

The index is a table of the SHA-256 digests seen so far, bucketed and sorted by
digest.  A new batch is reduced to one row for each digest, joined with the
index bucket by bucket to find what is new, and the new digests are appended.
The index itself is never shuffled, and neither are texts: 32 bytes stand for
each.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.catalog import read_table
from tickroute.llm.batches import column
from tickroute.llm.storage import written
from tickroute.workspace import new_run_dir, read_written

# Digests that more than one row in this many has are looked up in a broadcast
# table; there can be no more than this many of them.
HOT_SHARE = 1000


def text_digest(text: F.Column) -> F.Column:
    """SHA-256 of a text in which each run of ASCII white space counts as one space; null is an empty text."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


class DigestIndex:
    """The digests of all texts added so far, kept in the folder ``path``.

    Opening a folder that holds an index continues it, also in a later session.
    ``buckets`` is fixed when the index is made (default: the session's shuffle
    partitions) and ``id_type`` is the type of the documents' ids.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None):
        settings = read_written(spark, f"{path}/settings")
        if settings is None:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.createDataFrame([(buckets, id_type)], "buckets int, id_type string").coalesce(1).write.parquet(f"{path}/settings")
        else:
            buckets, id_type = settings.first()
        self.spark = spark
        self.table = "digests_" + hashlib.md5(path.encode()).hexdigest()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}/digests'"
        )

    def read(self) -> DataFrame:
        """digest, keep_id: one row for each different text."""
        return self.spark.table(self.table)

    def add(self, df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Index a batch.  One row per row of it: the id, keep_id, group_size, kept and digest.

        keep_id is the id under which the text came first: the smallest of the
        batch that brought it.  group_size counts the batch's rows with the
        text.  kept marks the row that stays.

        Null texts are empty texts.  Rows without an id stay only if no equal
        text has one.  Rows that share an id and a text cannot be told apart:
        all are marked alike.  Other columns are ignored, and an empty batch
        changes nothing.  A batch that is added again after a failure is found
        in the index and gives the same rows.
        """
        seen = written(df.select(column(id_col).alias("id"), text_digest(column(text_col)).alias("digest")), "digests")
        groups = written(seen.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("group_size")), "digest_groups")
        new = groups.join(self.read().hint("merge"), "digest", "left_anti")
        new.select("digest", F.col("first_id").alias("keep_id")).write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        known = groups.join(self.read().hint("merge"), "digest").select("digest", "keep_id", "group_size")
        return _looked_up(seen, written(known, "digest_answers")).select(
            F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
        )


def _looked_up(seen: DataFrame, known: DataFrame) -> DataFrame:
    """``seen`` with the columns of its digest.  A digest that many rows share is never one task's work."""
    limit = seen.count() / HOT_SHARE
    hot = known.where(F.col("group_size") > limit)
    spread = seen.join(F.broadcast(hot), "digest")
    others = seen.join(F.broadcast(hot.select("digest")), "digest", "left_anti")
    return spread.unionByName(others.join(known.where(F.col("group_size") <= limit), "digest"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays of those with an equal text."""
    index = DigestIndex(spark, new_run_dir(spark, "digest_index"))
    rows = index.add(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
