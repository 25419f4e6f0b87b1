"""The whole pipeline on small documents with odd rows and clashing columns.

Texts, labels and credentials are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DRAW = random.Random(11)
WORDS = [a + b + c for a in ("ba", "do", "ki", "lu") for b in ("ra", "st", "vel") for c in ("", "n", "mo")]
COLUMNS = "doc_id long, text string, n_chars long, score double, items string, secrets string, hit_spans int, n_words string, `a.b` string"


def prose(n: int) -> str:
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    leak = prose(12)
    texts = {i: prose(50) + (" zorgish" if i < 40 else "") for i in range(100)}
    texts |= {100: texts[60], 101: None, 102: "", 103: prose(20) + " " + leak + " " + prose(20), 104: prose(30) + " token=abcdefghijkl12 " + prose(9)}
    rows = [(i, t, len(t or ""), 0.25, "own", None if i % 2 else "kept", 7, "eight", f"dot {i}") for i, t in texts.items()]
    rows += [rows[70], (None, prose(40), 5, None, None, None, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in range(100)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", leak), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_columns_and_decide(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, tables)
        assert made.dtypes == docs.dtypes
        docs = spark.createDataFrame(made.collect(), docs.schema)
        kept.append(sorted(r.doc_id for r in docs.collect() if r.doc_id is not None))
    after_toxic, after_copies, after_leaks, after_secrets = kept
    assert after_toxic == sorted([*range(40, 105), 70])
    assert after_copies == [*range(40, 100), 101, 103, 104]
    assert after_leaks == after_secrets == [i for i in after_copies if i != 103]
    for r in docs.collect():
        was = before[r.doc_id]
        assert r[3:] == was[3:]
        if r.doc_id == 104:
            assert r.text == was.text.replace("token=abcdefghijkl12", "[secret]") and r.n_chars == len(r.text)
        else:
            assert r[:3] == was[:3]


def test_all_stages_run_one_after_another(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert packed.where("doc_id is not null").select("doc_id").distinct().count() == 62


def test_no_documents(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
