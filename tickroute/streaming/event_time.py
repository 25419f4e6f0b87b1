"""A lane on event-time windows: close windows on record time, divert late records.

Instead of sending a group again whenever more of its records arrive, this job
sends each (window, key) request once, when Spark's watermark has passed the end
of the window.  The watermark trails the newest record time by ``delay_ms``; it
and the open windows live in the query's checkpoint.

Bars that come after their window was closed are in no request.
:meth:`EventTimeLane.late_records` finds them by comparing the records with what
was sent.  Records without a broker time carry -1 ms, before any watermark, so
they are always late.

A live stream leaves its newest windows open.  When a bounded input has ended,
:func:`end_of_input` closes them: a heartbeat, an empty message that the lane
drops, dated after all else.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickroute.functions.timebucket import floor_div
from tickroute.lanes import Lane
from tickroute.operators.records import request_bars, typed_bars, validate, with_bar_json
from tickroute.operators.requests import render_requests
from tickroute.schema import ENVELOPE_SCHEMA, RECORD_KEY, REQUEST_COLUMNS
from tickroute.sinks.http import deliver
from tickroute.sources.envelopes import require_timestamps, select_topics
from tickroute.streaming.lane_job import _write_epoch

LAST_INSTANT = datetime(9999, 12, 31, tzinfo=timezone.utc)


def end_of_input(spark: SparkSession, topic: str) -> DataFrame:
    """One heartbeat on ``topic``, later than any record, as an envelope."""
    return spark.createDataFrame([(bytearray(b"0"), bytearray(), topic, 0, -1, LAST_INSTANT, 1)], ENVELOPE_SCHEMA)


@dataclass
class EventTimeLane:
    """``out_dir`` gets ``sent``, the requests with the records they carry, and ``receipts``."""

    lane: Lane
    out_dir: str
    checkpoint_dir: str
    delay_ms: int = 60_000
    transport: object | None = None

    def table(self, name: str) -> str:
        return f"{self.out_dir}/{name}/lane={self.lane.name}"

    def start(self, source: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Follow a stream of envelopes; by default until all that is there now is taken in."""
        lanes = [self.lane]
        records = require_timestamps(select_topics(source, self.lane.topics)).withWatermark("timestamp", f"{self.delay_ms} milliseconds")
        bars = with_bar_json(typed_bars(validate(records, lanes), lanes), lanes)
        window = F.window("timestamp", f"{self.lane.interval_ms} milliseconds")
        closed = bars.groupBy(window, "key").agg(F.collect_list(F.struct(*RECORD_KEY, "bar_json")).alias("items"))
        return (
            closed.writeStream.queryName(f"lane_{self.lane.name}_event_time")
            .outputMode("append")
            .option("checkpointLocation", self.checkpoint_dir)
            .foreachBatch(self._send)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _send(self, closed: DataFrame, epoch_id: int) -> None:
        """Write and post the requests of the windows that one micro-batch closed."""
        batch_id = floor_div(F.unix_millis("window.start"), self.lane.interval_ms)
        groups = closed.select(F.lit(self.lane.name).alias("lane"), batch_id.alias("batch_id"), "key", "items")
        carried = F.transform("items", lambda x: F.struct(*[x[c].alias(c) for c in RECORD_KEY]))
        _write_epoch(render_requests(groups.withColumn("records", carried), [self.lane], ["records"]), self.table("sent"), epoch_id)
        if self.transport is not None:
            written = self.sent(closed.sparkSession).where(F.col("epoch") == epoch_id)
            _write_epoch(deliver(written.select(*REQUEST_COLUMNS), self.transport), self.table("receipts"), epoch_id)

    def sent(self, spark: SparkSession) -> DataFrame:
        """The requests of all closed windows, with the ``records`` they carry."""
        records = "array<struct<topic string, partition int, offset long>>"
        schema = f"lane string, batch_id long, key int, url string, n_records long, body string, records {records}, epoch long"
        return spark.read.schema(schema).parquet(self.table("sent"))

    def late_records(self, envelopes: DataFrame) -> DataFrame:
        """The lane's ok bars that no request carries although their window is closed.

        ``envelopes`` holds the records that the job has taken in.
        """
        sent = self.sent(envelopes.sparkSession)
        last = sent.agg(F.max("batch_id").alias("last_closed"))  # one row
        bars = request_bars(select_topics(envelopes, self.lane.topics), [self.lane]).distinct()
        missing = bars.join(sent.select(F.inline("records")), RECORD_KEY, "left_anti")
        return missing.join(F.broadcast(last), F.col("batch_id") <= F.col("last_closed")).drop("last_closed")
