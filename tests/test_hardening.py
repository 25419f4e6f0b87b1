"""Faults that must not pass silently, and work that must stay linear."""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request

import pytest
from pyspark.sql import functions as F

from tickroute.functions.text import JAVA_DOUBLE_RE
from tickroute.lanes import lanes_from_table
from tickroute.operators.requests import group_requests
from tickroute.sinks.http import HttpTransport


@pytest.mark.parametrize(
    "fault",
    [http.client.IncompleteRead(b""), http.client.BadStatusLine("x"), TimeoutError(), urllib.error.URLError("refused")],
)
def test_transport_faults_give_a_failed_receipt(monkeypatch, fault):
    def broken(self, request, timeout):
        raise fault

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", lambda self, request, timeout=None: broken(self, request, timeout))
    answer = HttpTransport().post("http://host7:5000/tune", b"[]", "application/json", 1.0, {})
    assert answer.status is None and answer.error


def test_long_bad_number_is_rejected_at_once(spark):
    began = time.time()
    found = spark.range(1).select(F.concat(F.repeat(F.lit("7"), 100_000), F.lit("x")).rlike(JAVA_DOUBLE_RE)).first()[0]
    assert not found and time.time() - began < 10


def test_a_large_group_with_copies_is_one_request(spark, data_dir):
    lanes = lanes_from_table(spark.read.parquet(f"{data_dir}/sf0.001/lanes.parquet"))
    n = 50_000
    bars = spark.range(n + 500).select(
        F.lit("tune").alias("lane"), F.lit(1).cast("long").alias("batch_id"), F.lit(7).alias("key"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), (F.col("id") % n).alias("offset"), F.concat(F.lit('{"n":'), F.col("id") % n, F.lit("}")).alias("bar_json"),
    )
    began = time.time()
    row = group_requests(bars, lanes).first()
    assert row["n_records"] == n and time.time() - began < 60
    assert row["body"].startswith('[{"n":0},{"n":1}') or row["body"].startswith('[{"n":0}, {"n":1}')
