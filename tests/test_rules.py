"""Record rules on hand-made rows: decoding, keys, numbers, splitting, outcomes."""

from __future__ import annotations

import datetime as dt

import brute_force as bf
import pytest
from pyspark.sql import functions as F

from tickroute.lanes import PREDICT, TUNE, Lane
from tickroute.operators.records import outcomes_with_bars, typed_bars, validate, with_bar_json, with_batch
from tickroute.operators.requests import group_requests
from tickroute.schema import ENVELOPE_SCHEMA

P = Lane(PREDICT, ("series1", "series2"), "predict-", interval_ms=1000, n_fields=5, path="/predict")
T = Lane(TUNE, ("series1_tune",), "tune-", interval_ms=4000, n_fields=6, path="/tune")
T0 = dt.datetime(1970, 1, 1)

# (lane, key, value, expected outcome); keys and values are made up for the test
CASES = [
    ("predict", "1", "d 1 2 3 4", "ok"),
    ("predict", "+007", "d 1 2 3 4", "ok"),
    ("predict", "-1", "d 1 2 3 4", "ok"),
    ("predict", "1", "", "dropped"),
    ("predict", "x", "", "bad_key"),
    ("predict", None, "d 1 2 3 4", "bad_key"),
    ("predict", " 1", "d 1 2 3 4", "bad_key"),
    ("predict", "2147483648", "d 1 2 3 4", "bad_key"),
    ("predict", "١", "d 1 2 3 4", "bad_key"),
    ("predict", "1", None, "null_value"),
    ("predict", "1", "d 1 2 3 4  ", "ok"),
    ("predict", "1", " 1 2 3 4", "ok"),
    ("predict", "1", " d 1 2 3 4", "bad_arity"),
    ("predict", "1", "d  2 3 4", "bad_number"),
    ("predict", "1", "   ", "bad_arity"),
    ("predict", "1", "d\t1\t2\t3\t4", "bad_arity"),
    ("predict", "1", "2024-01-02 10:00 1 2 3 4", "bad_arity"),
    ("predict", "1", "d 1 2 3 4 5", "bad_arity"),
    ("predict", "1", "d 1e3 .5 5. 1.5d", "ok"),
    ("predict", "1", "d NaN Infinity -Infinity 4", "ok"),
    ("predict", "1", "d nan inf 3 4", "bad_number"),
    ("predict", "1", "d 1,5 2 3 4", "bad_number"),
    ("predict", "1", "d 1 2 3 4\r", "ok"),
    ("predict", "1", "d 0x1p3 2.5F 3 4", "ok"),
    ("predict", "1", "d 1 2 3 ٤", "bad_number"),
    ("tune", "1", "d 1 2 3 4 5\r", "bad_quantity"),
    ("tune", "1", "d 1 2 3 4 5.0", "bad_quantity"),
    ("tune", "1", "d x 2 3 4 y", "bad_quantity"),
    ("tune", "1", "d 1 2 3 4 -5", "ok"),
    ("tune", "1", "d 1 2 3 4", "bad_arity"),
]


def _envelopes(spark, rows):
    data = []
    for i, (lane, key, value, ts_ms) in enumerate(rows):
        topic = "series1" if lane == "predict" else "series1_tune"
        data.append((
            None if key is None else key.encode("utf-8"),
            None if value is None else value.encode("utf-8"),
            topic, 0, i, T0 + dt.timedelta(milliseconds=ts_ms), 1,
        ))
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def test_outcomes_match_cases_and_brute_force(spark):
    env = _envelopes(spark, [(lane, k, v, 0) for lane, k, v, _ in CASES])
    got = {r["offset"]: r["outcome"] for r in validate(env, [P, T]).collect()}
    for i, (lane, k, v, expected) in enumerate(CASES):
        n = 5 if lane == "predict" else 6
        assert bf.outcome(k, v, n) == expected, (k, v)
        assert got[i] == expected, (k, v, got[i])


def test_invalid_utf8_is_replaced_per_maximal_subpart(spark):
    # deliberately malformed byte strings, made up for the test
    raw = [b"\xff", b"a\xe2\x82b", b"\xed\xa0\x80", b"\xf0\x9f\x98", b"x\xc3", b"\xe2\x82\xac"]
    df = spark.createDataFrame([(b,) for b in raw], "b binary")
    from tickroute.functions.text import decode_utf8

    got = [r[0] for r in df.select(decode_utf8(F.col("b"))).collect()]
    assert got == [b.decode("utf-8", "replace") for b in raw]


def test_golden_requests(spark):
    rows = [
        ("predict", "1", "2024-01-02 10 12.5 9.75 11", 100),
        ("predict", "1", "", 200),
        ("predict", "01", "2024-01-03 11 13 10.5 12", 999),
        ("predict", "2", "2024-01-02 20 21 19 20.5", 1000),
        ("tune", "1", "2024-01-02 10 12.5 9.75 11 300", 100),
        ("tune", "1", "2024-01-02 10 12.5 9.75 11 300", 3999),
        ("tune", "1", "2024-01-03 11 13 10.5 12 40", 4000),
    ]
    env = _envelopes(spark, rows)
    # the third row comes from a second topic of the predict lane
    env = env.withColumn("topic", F.when(F.col("offset") == 2, "series2").otherwise(F.col("topic")))
    bars = with_bar_json(with_batch(typed_bars(validate(env, [P, T]), [P, T]), [P, T]), [P, T])
    req = group_requests(bars.select("lane", "batch_id", "key", "topic", "partition", "offset", "bar_json"), [P, T])
    got = sorted((r.lane, r.batch_id, r.url, r.body) for r in req.collect())
    assert got == sorted([
        ("predict", 0, "http://predict-1:5000/predict",
         '[{"date":"2024-01-02","open":10.0,"high":12.5,"low":9.75,"close":11.0},'
         '{"date":"2024-01-03","open":11.0,"high":13.0,"low":10.5,"close":12.0}]'),
        ("predict", 1, "http://predict-2:5000/predict",
         '[{"date":"2024-01-02","open":20.0,"high":21.0,"low":19.0,"close":20.5}]'),
        ("tune", 0, "http://tune-1:5000/tune",
         '[{"date":"2024-01-02","quantity":300,"open":10.0,"high":12.5,"low":9.75,"close":11.0},'
         '{"date":"2024-01-02","quantity":300,"open":10.0,"high":12.5,"low":9.75,"close":11.0}]'),
        ("tune", 1, "http://tune-1:5000/tune",
         '[{"date":"2024-01-03","quantity":40,"open":11.0,"high":13.0,"low":10.5,"close":12.0}]'),
    ])


def test_quoted_json(spark):
    from tickroute.operators.records import with_quoted_json

    env = _envelopes(spark, [("predict", "1", "2024-01-02 10 12.5 9.75 11", 0),
                             ("tune", "1", "2024-01-02 10 12.5 9.75 11 300", 0)])
    out = with_quoted_json(typed_bars(validate(env, [P, T]), [P, T]), [P, T])
    got = {r.lane: r.json for r in out.collect()}
    assert got["predict"] == '{"date": "2024-01-02", "open": "10.0",  "high": "12.5", "low": "9.75", "close": "11.0"}'
    assert got["tune"] == ('{"date": "2024-01-02", "quantity": 300, "open": "10.0",  "high": "12.5", '
                           '"low": "9.75", "close": "11.0"}')


def test_no_timestamp_falls_in_batch_minus_one(spark):
    env = _envelopes(spark, [("predict", "1", "d 1 2 3 4", -1)])
    got = with_batch(validate(env, [P]), [P]).select("batch_id").first()[0]
    assert got == -1


@pytest.mark.parametrize("x", [11.0, 9.75, 1e7, 1e-4, 0.001, 9999999.0, 123.456, 1e-3 * 0.999, -2.5])
def test_price_text_is_java_double_text(spark, x):
    df = spark.createDataFrame([(x,)], "d double")
    assert df.select(F.col("d").cast("string")).first()[0] == bf.java_double_text(x)


def test_held_outcomes_carry_the_value_of_malformed_records_only(spark):
    rows = [(b"1", b"d 1 2 3 4", "series1", 0, 0, T0, 1), (b"x", b"d 1 2 3 4", "series1", 0, 1, T0, 1),
            (b"1", b"", "series1", 0, 2, T0, 1)]
    held = outcomes_with_bars(spark.createDataFrame(rows, ENVELOPE_SCHEMA), [P])
    assert not {"tokens", "line", "value_text"} & set(held.columns)
    got = {r.offset: (r.outcome, r.bar_json, r.key_bytes, r.value) for r in held.collect()}
    bar = '{"date":"d","open":1.0,"high":2.0,"low":3.0,"close":4.0}'
    assert got == {0: ("ok", bar, None, None), 1: ("bad_key", None, b"x", b"d 1 2 3 4"), 2: ("dropped", None, None, None)}
