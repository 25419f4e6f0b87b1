"""Exact duplicates through the persistent index.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from tickroute.llm.digest_index import DigestIndex
from tickroute.workspace import new_run_dir

FIRST = [(4, "a  b\n"), (2, "a b "), (9, "a b"), (1, None), (3, ""), (5, " "), (6, "x" * 300_000), (7, "x" * 300_000), (None, "a b")]
SECOND = [(0, "a\tb "), (8, "new"), (8, "new"), (10, "new"), (None, "lone")]


def plain(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def rows(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in df.collect()), key=repr)


def expected(batch, known):
    groups = {}
    for i, text in batch:
        groups.setdefault(plain(text), []).append(i)
    for text, ids in groups.items():
        known.setdefault(text, min((i for i in ids if i is not None), default=None))
    return sorted(((i, known[plain(t)], len(groups[plain(t)]), i == known[plain(t)], hashlib.sha256(plain(t).encode()).digest()) for i, t in batch), key=repr)


def test_batches_are_compared_with_all_before_them(spark):
    schema = "doc_id long, text string, digest string, keep_id string"
    first, second = (spark.createDataFrame([(*r, "x", "y") for r in batch], schema) for batch in (FIRST, SECOND))
    path, known = new_run_dir(spark, "index_test"), {}
    index = DigestIndex(spark, path, buckets=5)
    assert rows(index.add(first)) == expected(FIRST, known)
    assert index.add(first.where("false")).count() == 0
    spark.sql(f"DROP TABLE {index.table}")  # as in a new session: the folder alone is left
    again = DigestIndex(spark, path)
    assert rows(again.add(second)) == expected(SECOND, known)
    assert rows(again.add(second)) == expected(SECOND, known)
    assert again.read().count() == len(known)


def test_the_index_is_not_shuffled(spark):
    index = DigestIndex(spark, new_run_dir(spark, "index_test"))
    new = spark.createDataFrame([(bytearray(b"x"),)], "digest binary")
    plan = new.join(index.read().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1


def test_a_text_that_most_rows_share(spark):
    df = spark.range(5000).selectExpr("id AS doc_id", "IF(id % 3 = 0, string(id), 'the same') AS text")
    got = DigestIndex(spark, new_run_dir(spark, "index_test")).add(df)
    assert got.where("kept").count() == 1668 and got.where("keep_id = 1 AND group_size = 3333").count() == 3333
