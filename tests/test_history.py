"""The history of bars over restarts and in any order of arrival.  All bars here are made up for the tests."""

from __future__ import annotations

import os

from test_reports import Model, _ts, same

from tickroute.lanes import standard_lanes
from tickroute.schema import ENVELOPE_SCHEMA
from tickroute.sources.envelopes import replay_stream
from tickroute.streaming import queries as streaming
from tickroute.streaming.history import BarHistory
from tickroute.workspace import new_run_dir

PRICES = ("open", "high", "low", "close")


def test_history_has_the_newest_version_of_each_bar(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    versions = {}
    for r in Model(root).records.values():
        if r.get("outcome") == "ok":
            versions.setdefault((r["lane"], r["ikey"], r["toks"][0]), []).append(r)
    want = []
    for bar, rows in versions.items():
        r = max(rows, key=lambda r: (r["ms"], r["topic"].encode(), r["partition"], r["offset"]))
        want.append((*bar, r["qty"], *r["prices"], _ts(r["ms"]), len(rows)))
    same(streaming.latest_bar_history(spark, "file://" + os.path.abspath(root)), want)


def test_order_repeats_and_restarts_do_not_change_the_history(spark):
    lanes = standard_lanes(["quotes"], "p-", "t-")

    def record(key, value, topic, offset, second):
        return bytearray(key, "ascii"), bytearray(value, "ascii"), topic, 0, offset, _ts(1000 * second), 1

    first = [record("7", "mon 1 2 3 4", "quotes", 0, 5), record("+7", "mon 9 2 3 4", "quotes", 1, 9), record("8", "mon 1 1 1 1 5", "quotes_tune", 0, 1)]
    second = [first[1], record("07", "mon 5 5 5 5", "quotes", 2, 7), record("x", "mon 1 1 1 1", "quotes", 3, 8), first[2]]
    want = [("predict", 7, "mon", None, 9.0, 2.0, 3.0, 4.0, _ts(9000), 3), ("tune", 8, "mon", 5, 1.0, 1.0, 1.0, 1.0, _ts(1000), 1)]
    for arrivals in ([first, second], [second, first]):
        run = new_run_dir(spark, "history_test")
        for part in arrivals:  # each part lands while the history is stopped
            spark.createDataFrame(part, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/landed")
            history = BarHistory(lanes, f"{run}/out", f"{run}/checkpoint")
            history.start(replay_stream(spark, f"{run}/landed")).awaitTermination()
        same(history.table(spark), want)
