"""Property tests on generated keys and lines (all made up by the generators)."""

from __future__ import annotations

import datetime as dt

import brute_force as bf
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickroute.lanes import PREDICT, TUNE, Lane
from tickroute.operators.records import request_bars, validate
from tickroute.operators.requests import group_requests
from tickroute.schema import ENVELOPE_SCHEMA

P = Lane(PREDICT, ("p",), "predict-", interval_ms=1000, n_fields=5, path="/predict")
T = Lane(TUNE, ("t",), "tune-", interval_ms=4000, n_fields=6, path="/tune")
T0 = dt.datetime(2026, 3, 2, 8, 0, 0)

numbers = st.sampled_from(["1", "2.5", "-3", "1e3", ".5", "5.", "1.5d", "2F", "0x1p3", "NaN", "-Infinity",
                           "nan", "inf", "1,5", "", "x", "12.0", " 7", "7\r", "١"])
quantities = st.sampled_from(["1", "-5", "007", "2147483648", "5.0", "x", ""])
keys = st.one_of(st.none(), st.sampled_from(["1", "2", "02", "+2", "-1", " 1", "x", "2147483648", "١"]))
dates = st.sampled_from(["2026-02-27", "20260227", "", 'a"b', "d\\x"])


@st.composite
def records(draw):
    lane = draw(st.sampled_from(["p", "t"]))
    fields = [draw(dates)] + [draw(numbers) for _ in range(4)]
    if lane == "t":
        fields.append(draw(quantities))
    n_extra = draw(st.integers(0, 1))
    fields += [draw(numbers) for _ in range(n_extra)]
    line = " ".join(fields) + draw(st.sampled_from(["", " ", "  "]))
    value = draw(st.one_of(st.just(line), st.just(line), st.sampled_from(["", "   ", None])))
    return lane, draw(keys), value, draw(st.integers(0, 9000))


def _frame(spark, rows, partitions):
    data = [(None if k is None else k.encode(), None if v is None else v.encode(), topic, 0, i,
             T0 + dt.timedelta(milliseconds=ms), 1) for i, (topic, k, v, ms) in enumerate(rows)]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA).repartition(partitions)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(records(), min_size=1, max_size=30))
def test_outcomes_account_for_every_record_and_ignore_partitioning(spark, rows):
    lanes = [P, T]
    outcomes = {r.offset: r.outcome for r in validate(_frame(spark, rows, 3), lanes).collect()}
    expected = {i: bf.outcome(k, v, 5 if topic == "p" else 6) for i, (topic, k, v, _) in enumerate(rows)}
    assert outcomes == expected
    ok = sum(1 for o in expected.values() if o == "ok")
    one = group_requests(request_bars(_frame(spark, rows, 1), lanes), lanes).collect()
    many = group_requests(request_bars(_frame(spark, rows, 7), lanes), lanes).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    assert sum(r.n_records for r in one) == ok
    model = bf.lane_requests(
        [dict(key=None if k is None else k.encode(), value=None if v is None else v.encode(), topic=topic,
              partition=0, offset=i, ts_ms=int((T0 - dt.datetime(1970, 1, 1)).total_seconds() * 1000) + ms)
         for i, (topic, k, v, ms) in enumerate(rows)],
        [dict(lane=x.name, topics=list(x.topics), host_prefix=x.host_prefix, port=x.port, path=x.path,
              interval_ms=x.interval_ms, n_fields=x.n_fields) for x in lanes],
    )
    assert {(r.lane, r.batch_id, r.key): (r.url, r.n_records, r.body) for r in one} == model
