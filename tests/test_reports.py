"""Every report and stage compared with a plain-Python reading of its rule.

The model works per distinct broker record, in memory, on the sf0.01 and odd
tables; the Spark plans run the same data through their distributed plans.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import brute_force as bf
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tickroute.plans import archive_health, monitoring, stages
from tickroute.streaming import queries as streaming

MINUTE, HOUR = 60_000, 3_600_000


def _ts(ms):
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc).replace(tzinfo=None)


class Model:
    def __init__(self, root):
        t = pq.read_table(os.path.join(root, "envelopes.parquet"))
        ts = [x // 1000 for x in pc.cast(t["timestamp"], pa.int64()).to_pylist()]
        self.lanes = {x["lane"]: x for x in pq.read_table(os.path.join(root, "lanes.parquet")).to_pylist()}
        topic_lane = {tp: name for name, x in self.lanes.items() for tp in x["topics"]}
        self.records = {}
        cols = [t[c].to_pylist() for c in ["key", "value", "topic", "partition", "offset", "timestampType"]]
        for k, v, tp, p, o, tt, ms in zip(*cols, ts):
            rk = (tp, p, o)
            if rk in self.records:
                continue
            lane = topic_lane.get(tp)
            r = dict(key=k, value=v, topic=tp, partition=p, offset=o, tt=tt, ms=ms, lane=lane)
            r["key_text"], r["value_text"] = bf.decode(k), bf.decode(v)
            r["ikey"] = bf.int32(r["key_text"])
            if lane:
                cfg = self.lanes[lane]
                r["outcome"] = bf.outcome(r["key_text"], r["value_text"], cfg["n_fields"])
                r["batch"] = ms // cfg["interval_ms"]
                if r["outcome"] == "ok":
                    toks = bf.split_line(r["value_text"])
                    r["toks"] = toks
                    r["prices"] = [bf.java_double(x) for x in toks[1:5]]
                    r["qty"] = bf.int32(toks[5]) if cfg["n_fields"] == 6 else None
                    r["bar_json"] = bf.bar_json(toks, cfg["n_fields"] == 6)
            self.records[rk] = r
        self.requests = bf.lane_requests(
            [dict(key=r["key"], value=r["value"], topic=r["topic"], partition=r["partition"],
                  offset=r["offset"], ts_ms=r["ms"]) for r in self.records.values()],
            list(self.lanes.values()))

    def lane_recs(self):
        return [r for r in self.records.values() if r["lane"]]

    def ok(self, lane=None):
        return [r for r in self.lane_recs() if r["outcome"] == "ok" and (lane is None or r["lane"] == lane)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, Model(root)


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def same(df, expected):
    assert rows(df) == sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)


def test_record_stages(spark, case):
    root, m = case
    recs = m.lane_recs()
    same(stages.decode_messages(spark, root),
         [(r["topic"], r["partition"], r["offset"], r["key_text"], r["value_text"]) for r in m.records.values()])
    keyed = [(r["lane"], r["topic"], r["partition"], r["offset"], r["ikey"], r["value_text"]) for r in recs]
    same(stages.keyed_lines(spark, root), keyed)
    same(stages.drop_empty_lines(spark, root), [k for k in keyed if k[5] != ""])
    same(stages.split_lines(spark, root),
         [(k[0], k[1], k[2], k[3], k[4], tuple(bf.split_line(k[5])), len(bf.split_line(k[5])))
          for k in keyed if k[5] not in ("", None)])
    same(stages.reject_malformed(spark, root),
         [(r["lane"], r["topic"], r["partition"], r["offset"], r["outcome"]) for r in recs])


def test_copies_are_removed_before_lines_are_split(spark, case):
    root, _ = case
    plan = stages.split_lines(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    removal = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert len(removal) == 1 and "tokens" not in removal[0]


def test_parsed_bars_and_renderings(spark, case):
    root, m = case
    same(stages.parse_predict_bars(spark, root),
         [(r["topic"], r["partition"], r["offset"], r["ikey"], r["toks"][0], *r["prices"]) for r in m.ok("predict")])
    same(stages.parse_tune_bars(spark, root),
         [(r["topic"], r["partition"], r["offset"], r["ikey"], r["toks"][0], r["qty"], *r["prices"])
          for r in m.ok("tune")])

    def quoted(r):
        o, h, lo, c = (bf.java_double_text(x) for x in r["prices"])
        q = f'"quantity": {r["qty"]}, ' if r["lane"] == "tune" else ""
        return f'{{"date": "{r["toks"][0]}", {q}"open": "{o}",  "high": "{h}", "low": "{lo}", "close": "{c}"}}'

    same(stages.predict_bar_quoted_json(spark, root),
         [(r["topic"], r["partition"], r["offset"], quoted(r)) for r in m.ok("predict")])
    same(stages.tune_bar_quoted_json(spark, root),
         [(r["topic"], r["partition"], r["offset"], quoted(r)) for r in m.ok("tune")])
    for lane, fn in [("predict", stages.predict_endpoint), ("tune", stages.tune_endpoint)]:
        cfg = m.lanes[lane]
        same(fn(spark, root), [(k, f"http://{cfg['host_prefix']}{k}:{cfg['port']}{cfg['path']}")
                               for k in {r["ikey"] for r in m.ok(lane)}])


def test_groups_and_payloads(spark, case):
    root, m = case
    for lane, group_fn, payload_fn in [
        ("predict", stages.group_predict_bars, stages.predict_payload_json),
        ("tune", stages.group_tune_bars, stages.tune_payload_json),
    ]:
        groups = defaultdict(list)
        for r in m.ok(lane):
            groups[(r["batch"], r["ikey"])].append(r)
        exp = []
        for (b, k), items in groups.items():
            items.sort(key=lambda r: (r["topic"], r["partition"], r["offset"]))
            for i, r in enumerate(items, 1):
                q = [r["qty"]] if lane == "tune" else []
                exp.append((b, k, i, r["toks"][0], *q, *r["prices"]))
        same(group_fn(spark, root), exp)
        same(payload_fn(spark, root), [(b, k, body) for (ln, b, k), (_, _, body) in m.requests.items() if ln == lane])


def test_buckets_and_sources(spark, case):
    root, m = case
    for lane, fn in [("predict", stages.micro_batch_buckets), ("tune", stages.tumbling_window)]:
        iv = m.lanes[lane]["interval_ms"]
        same(fn(spark, root), [(r["topic"], r["partition"], r["offset"], r["batch"], _ts(r["batch"] * iv),
                               _ts((r["batch"] + 1) * iv)) for r in m.lane_recs() if r["lane"] == lane])
    starts = {}
    cut = int(datetime(2026, 3, 2, 10, tzinfo=timezone.utc).timestamp() * 1000)
    for r in m.lane_recs():
        if r["ms"] >= cut:
            tp = (r["topic"], r["partition"])
            starts[tp] = min(starts.get(tp, r["offset"]), r["offset"])
    same(stages.source_start_position(spark, root),
         [(r["lane"], r["topic"], r["partition"], r["offset"]) for r in m.lane_recs()
          if (r["topic"], r["partition"]) in starts and r["offset"] >= starts[(r["topic"], r["partition"])]])


def test_archive_reports(spark, case):
    root, m = case
    allr = list(m.records.values())

    def wellformed(b):
        if b is None:
            return True
        try:
            bytes(b).decode("utf-8")
            return True
        except UnicodeDecodeError:
            return False

    same(archive_health.invalid_utf8_messages(spark, root),
         [(r["topic"], r["partition"], r["offset"], not wellformed(r["key"]), not wellformed(r["value"]))
          for r in allr if not (wellformed(r["key"]) and wellformed(r["value"]))])
    same(archive_health.long_values(spark, root),
         [(r["topic"], r["partition"], r["offset"], len(r["value"]), r["lane"], r.get("outcome"))
          for r in allr if r["value"] is not None and len(r["value"]) > 1024])


def test_quality_reports(spark, case):
    root, m = case
    bad = [r for r in m.lane_recs() if r["outcome"] not in ("ok", "dropped")]
    same(monitoring.reject_reasons_by_topic_hour(spark, root),
         [(tp, _ts(h), reason, n) for (tp, h, reason), n in
          Counter((r["topic"], r["ms"] // HOUR * HOUR, r["outcome"]) for r in bad).items()])
    spell = Counter((r["ikey"], r["key_text"]) for r in m.lane_recs() if r["ikey"] is not None)
    per_key = Counter(k for k, _ in spell)
    same(monitoring.key_spelling_variants(spark, root),
         [(k, s, n) for (k, s), n in spell.items() if per_key[k] > 1])
    cov = defaultdict(lambda: [0, 0])
    for r in m.ok():
        cov[r["ikey"]][0 if r["lane"] == "predict" else 1] += 1
    same(monitoring.lane_key_coverage(spark, root), [(k, a, b) for k, (a, b) in cov.items()])

    def broken(r):
        o, h, lo, c = r["prices"]
        nan = any(math.isnan(x) for x in r["prices"])
        out = []
        if nan or any(math.isinf(x) for x in r["prices"]):
            out.append("not_finite")
        if h < lo:
            out.append("high_below_low")
        if o < lo or o > h:
            out.append("open_outside")
        if c < lo or c > h:
            out.append("close_outside")
        if any(x < 0 for x in r["prices"]):
            out.append("negative_price")
        if r["qty"] is not None and r["qty"] < 0:
            out.append("negative_quantity")
        return out

    same(monitoring.bar_consistency_report(spark, root),
         [(r["lane"], r["topic"], r["partition"], r["offset"], r["ikey"], rule) for r in m.ok() for rule in broken(r)])
    times = defaultdict(list)
    for r in m.ok():
        if r["tt"] != -1:
            times[(r["lane"], r["ikey"])].append(r["ms"])
    exp = []
    for (lane, k), ts in times.items():
        ts.sort()
        exp += [(lane, k, _ts(a), _ts(b), b - a) for a, b in zip(ts, ts[1:]) if b - a > 900_000]
    same(monitoring.stale_keys(spark, root), exp)


def test_traffic_reports(spark, case):
    root, m = case
    exp = []
    for lane in m.lanes:
        counts = Counter(r["ikey"] for r in m.ok(lane))
        total = sum(counts.values())
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        exp += [(lane, i, k, n, n / total) for i, (k, n) in enumerate(ranked, 1)]
    same(monitoring.top_keys_by_bars(spark, root), exp)

    per_batch = Counter((r["lane"], r["batch"]) for r in m.lane_recs())
    minutes = defaultdict(list)
    for (lane, b), n in per_batch.items():
        minutes[(lane, b * m.lanes[lane]["interval_ms"] // MINUTE * MINUTE)].append((b, n))
    exp = []
    for (lane, mi), items in minutes.items():
        top = max(n for _, n in items)
        exp.append((lane, _ts(mi), sum(n for _, n in items), top, min(b for b, n in items if n == top)))
    same(monitoring.peak_input_rate(spark, root), exp)

    keys = defaultdict(set)
    hourly = defaultdict(Counter)
    for r in m.ok():
        start = r["batch"] * m.lanes[r["lane"]]["interval_ms"]
        keys[(r["lane"], start // MINUTE * MINUTE)].add(r["ikey"])
        hourly[(r["lane"], start // HOUR * HOUR)][r["ikey"]] += 1
    got = {(x.lane, x.minute): x.approx_keys for x in monitoring.approx_distinct_keys_per_minute(spark, root).collect()}
    assert set(got) == {(lane, _ts(mi)) for lane, mi in keys}
    for (lane, mi), ks in keys.items():
        assert abs(got[(lane, _ts(mi))] - len(ks)) <= 0.05 * len(ks)
    heavy = {(x.lane, x.hour, x.key): x.est_share for x in monitoring.approx_heavy_keys_per_hour(spark, root).collect()}
    for (lane, h), counts in hourly.items():
        total = sum(counts.values())
        for k, n in counts.items():
            share = n / total
            if share >= 0.05:
                assert abs(heavy[(lane, _ts(h), k)] - share) <= 0.1 * share
            if share < 0.04:
                assert (lane, _ts(h), k) not in heavy


def test_streams_over_the_archive(spark, case):
    root, m = case
    counts = Counter((r["lane"], r["ms"] // MINUTE * MINUTE, r["outcome"]) for r in m.lane_recs())
    same(streaming.outcome_counts_per_minute_stream(spark, root),
         [(ln, _ts(mi), o, n) for (ln, mi, o), n in counts.items()])
    archive = streaming.archive_envelopes(spark, root)
    same(archive.select("topic", "partition", "offset", "timestamp", "record_date"),
         [(r["topic"], r["partition"], r["offset"], _ts(r["ms"]), _ts(r["ms"]).date()) for r in m.records.values()])
