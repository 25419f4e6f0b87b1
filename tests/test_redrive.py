"""Quarantined records that only white space has damaged.  The damaged messages are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import brute_force as bf
from test_reports import Model

from tickroute.lanes import standard_lanes
from tickroute.plans.redrive import quarantine_state, redrive, redrive_repaired_rejects
from tickroute.schema import ENVELOPE_SCHEMA
from tickroute.sinks.http import RecordingTransport
from tickroute.workspace import new_run_dir

# The characters with the Unicode property White_Space.
WHITE_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def repaired(text):
    return None if text is None else re.sub(WHITE_SPACE, " ", text).strip(" ")


def test_repaired_records_equal_a_plain_reading(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    m = Model(root)
    groups = defaultdict(list)
    for r in m.records.values():
        if r["lane"] and r["outcome"] not in ("ok", "dropped"):
            cfg = m.lanes[r["lane"]]
            key, value = repaired(r["key_text"]), repaired(r["value_text"])
            if bf.outcome(key, value, cfg["n_fields"]) == "ok":
                bar = bf.bar_json(bf.split_line(value), cfg["n_fields"] == 6)
                groups[r["lane"], r["batch"], bf.int32(key)].append((r["topic"], r["partition"], r["offset"], bar))
    want = {g: (len(b), "[" + ",".join(x[-1] for x in sorted(b)) + "]") for g, b in groups.items()}
    got = {(r.lane, r.batch_id, r.key): (r.n_records, r.body) for r in redrive_repaired_rejects(spark, root).collect()}
    assert want and got == want


def test_a_second_run_sends_only_what_is_new(spark):
    lanes = standard_lanes(["quotes"], "p-", "t-")

    def reject(key, value, offset):
        return bytearray(key, "utf-8"), bytearray(value, "utf-8"), "quotes", 0, offset, None, 1

    rows = [reject(" 7", "mon\t1 2  3 4\r", 0), reject("7\u3000", " mon 1\xa02 3 4", 1), reject("7x", "mon 1 2 3 4", 2), reject("7", "\t ", 3)]
    rejects = spark.createDataFrame(rows, ENVELOPE_SCHEMA).selectExpr("* except (timestamp)", "timestamp_millis(offset) AS timestamp")
    ledger = new_run_dir(spark, "redrive_test")
    (sent,) = redrive(rejects.where("offset != 1"), lanes, ledger, RecordingTransport()).collect()
    assert (sent.key, sent.n_records) == (7, 1)
    (sent,) = redrive(rejects, lanes, ledger, RecordingTransport()).collect()
    assert sent.n_records == 1
    assert redrive(rejects, lanes, ledger, RecordingTransport()).count() == 0
    assert {r.offset for r in quarantine_state(rejects, ledger).where("redriven").collect()} == {0, 1}
