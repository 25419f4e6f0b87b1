"""Delivery against reported outages, retries, merged windows and the event-time lane."""

from __future__ import annotations

import os
from datetime import timezone

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from test_reports import _ts
from tickroute.lanes import standard_lanes
from tickroute.plans.common import requests
from tickroute.schema import ENVELOPE_SCHEMA
from tickroute.sources.envelopes import replay_stream
from tickroute.streaming.event_time import EventTimeLane
from tickroute.streaming.queries import tune_lane_event_time
from tickroute.workspace import new_run_dir

INTERVAL = {"predict": 1000, "tune": 4000}


def _ms(ts):
    return round(ts.replace(tzinfo=timezone.utc).timestamp() * 1000)


def _outages(root):
    t = pq.read_table(os.path.join(root, "host_outages.parquet"))
    ms = {c: [None if x is None else x // 1000 for x in pc.cast(t[c], pa.int64()).to_pylist()]
          for c in ["starts_at", "ends_at"]}
    rows = []
    for i, r in enumerate(t.to_pylist()):
        lane = None if r["lane"] is None else r["lane"].strip().lower()
        s, e = ms["starts_at"][i], ms["ends_at"][i]
        if e is not None and e < s:
            continue
        rows.append((r["outage_id"], lane, r["key"], s, e, r["status"]))
    return rows


def _status(outages, lane, key, t):
    hits = [o for o in outages
            if o[2] == key and (o[1] is None or o[1] == lane) and o[3] <= t and (o[4] is None or t < o[4])]
    return 200 if not hits else min(hits)[5]


def test_event_time_lane_sends_each_window_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = tune_lane_event_time(spark, root, delay_ms=60_000)
    # records without a time have no window to wait for: they are late
    want = requests(spark, root, "tune").where("batch_id >= 0")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_records_behind_the_watermark_go_to_the_late_table(spark):
    (_, tune) = standard_lanes(["quotes"], "p-", "t-")
    run = new_run_dir(spark, "event_time_test")
    job = EventTimeLane(tune, f"{run}/out", f"{run}/checkpoint", delay_ms=10_000)

    def land(*seconds_and_offsets):  # made-up bars
        rows = [(bytearray(b"7"), bytearray(b"mon 1 2 3 4 5"), "quotes_tune", 0, offset, _ts(1000 * s), 1) for s, offset in seconds_and_offsets]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/landed")
        job.start(replay_stream(spark, f"{run}/landed")).awaitTermination()

    land((100, 0), (101, 1), (130, 2))
    assert [(r.batch_id, r.n_records) for r in job.sent(spark).collect()] == [(25, 2)]
    land((102, 3), (128, 4), (129, 5), (160, 6))
    assert sorted((r.batch_id, r.n_records) for r in job.sent(spark).collect()) == [(25, 2), (32, 3)]
    assert [r.offset for r in job.late_records(spark.read.parquet(f"{run}/landed")).collect()] == [3]
