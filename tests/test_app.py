"""Start-up settings, lane construction and broker options."""

from __future__ import annotations

import json
import os

import pytest

from tickroute.sources.envelopes import kafka_offsets_json
from tickroute.streaming.app import bootstrap_address, parse_settings, run


def test_bad_settings_are_refused():
    with pytest.raises(SystemExit):
        parse_settings(["broker", "p"])
    with pytest.raises(SystemExit):
        parse_settings(["broker", "p", "t", "--topics", " , "])
    with pytest.raises(ValueError):
        bootstrap_address("a,,b")
    assert bootstrap_address("a:1,b") == "a:1,b:9092"


def test_start_offsets_as_kafka_json():
    got = json.loads(kafka_offsets_json({("t", 0): 5, ("t", 1): 7, ("u", 0): 0}))
    assert got == {"t": {"0": 5, "1": 7}, "u": {"0": 0}}


def test_session_settings_respect_the_cluster(spark):
    from tickroute.session import recommended_conf, tune_session

    conf = recommended_conf(8)
    assert conf["spark.sql.session.timeZone"] == "UTC" and conf["spark.sql.shuffle.partitions"] == "24"
    configured = dict(spark.sparkContext.getConf().getAll())
    applied = tune_session(spark, 8)
    assert not set(applied) & set(configured)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_lane_settings_are_checked(spark):
    from tickroute.lanes import Lane, lanes_from_table

    rows = [("predict", ["a", "b"], "p-", 5000, "/predict", 1000, 5, " "),
            ("tune", ["b_tune"], "t-", 5000, "/tune", 4000, 6, " ")]
    schema = "lane string, topics array<string>, host_prefix string, port int, path string, interval_ms bigint, n_fields int, separator string"
    lanes = lanes_from_table(spark.createDataFrame(rows, schema))
    assert [lane.name for lane in lanes] == ["predict", "tune"] and lanes[1].has_quantity
    clash = rows + [("audit", ["a"], "x-", 5000, "/x", 1000, 5, " ")]
    with pytest.raises(ValueError):
        lanes_from_table(spark.createDataFrame(clash, schema))
    with pytest.raises(ValueError):
        Lane("bad", ("a",), "p-", n_fields=7)
