"""Lane jobs run as streams over a data set, returning what they delivered.

Each function replays the data set's envelope archive through the streaming
lane jobs into a new run folder under the shared checkpoint root, posting to
a recording endpoint, and returns the tables the run wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.catalog import read_envelopes, read_lanes, read_table, table_path
from tickroute.lanes import PREDICT, TUNE, lane_by_name
from tickroute.schema import ENVELOPE_COLUMNS, REJECT_SCHEMA, REQUEST_COLUMNS, REQUEST_SCHEMA
from tickroute.sinks.http import RecordingTransport
from tickroute.sources.envelopes import capped_replay, distinct_records, replay_stream, select_topics
from tickroute.streaming.event_time import EventTimeLane, end_of_input
from tickroute.streaming.history import BarHistory
from tickroute.workspace import new_run_dir

# A slice brings records of the last minutes: short folders to look them up in, but not too many files.
RESTART_STAGING_MS = 10 * 60_000


def latest_bar_history(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every bar per lane, key and date, kept by a stream over the archive."""
    run = new_run_dir(spark, "bar_history")
    history = BarHistory(read_lanes(spark, root), f"{run}/out", f"{run}/checkpoints/history")
    history.start(replay_stream(spark, table_path(root, "envelopes"))).awaitTermination()
    return history.table(spark)


def archive_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Land the envelope stream into an archive with one row per broker record."""
    from tickroute.streaming.archive import land

    run = new_run_dir(spark, "archive")
    src = replay_stream(spark, table_path(root, "envelopes"))
    archive = land(spark, src, f"{run}/archive", f"{run}/checkpoints/archive")
    return archive.select(*ENVELOPE_COLUMNS, "record_date")


def outcome_counts_per_minute_stream(spark: SparkSession, root: str) -> DataFrame:
    """Validation outcomes per lane and minute of record time, kept by a stream."""
    from tickroute.streaming.monitor import OutcomeMonitor

    lanes = read_lanes(spark, root)
    run = new_run_dir(spark, "outcome_monitor")
    monitor = OutcomeMonitor(lanes, f"{run}/out")
    src = replay_stream(spark, table_path(root, "envelopes"))
    monitor.start(src, f"{run}/checkpoints/monitor").awaitTermination()
    return monitor.table(spark)


def tune_lane_event_time(spark: SparkSession, root: str, delay_ms: int = 60_000) -> DataFrame:
    """The tune lane on event-time 4 s windows closed by a watermark: each window's
    request is sent once, and late records go to a side table."""
    lane = lane_by_name(read_lanes(spark, root), TUNE)
    run = new_run_dir(spark, "tune_event_time")
    job = EventTimeLane(lane, f"{run}/out", f"{run}/checkpoints/tune", delay_ms, RecordingTransport())
    ends = end_of_input(spark, lane.topics[0])
    ends.limit(0).write.parquet(f"{run}/ends")
    source = replay_stream(spark, table_path(root, "envelopes")).union(replay_stream(spark, f"{run}/ends"))
    job.start(source).awaitTermination()
    # the archive has an end: close the windows that a live lane would keep open
    ends.write.mode("append").parquet(f"{run}/ends")
    job.start(source).awaitTermination()
    job.late_records(read_envelopes(spark, root)).write.parquet(job.table("late"))
    return job.sent(spark).select(*REQUEST_COLUMNS)
