"""Command-line entry point: run the predict and tune lanes side by side.

    spark-submit -m tickroute.streaming.app BROKER PREDICT_PREFIX TUNE_PREFIX \\
        --topics quotes_eu,quotes_us --out hdfs:///tickroute/out

The three positional settings are the broker address (``host`` or
``host:port``; port 9092 is assumed when missing) and the host prefixes of
the predict and tune endpoints.  ``--topics`` names the predict topics; the
tune lane reads each with the ``_tune`` suffix.  ``--replay`` reads an
envelope archive (a parquet file or folder) instead of the broker.
Both lanes are started before either is awaited, each keeps its own
checkpoint, and the application stops when either lane fails.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tickroute.functions.timebucket import HOUR_MS, MINUTE_MS
from tickroute.lanes import Lane, standard_lanes
from tickroute.sinks.http import HttpTransport, RecordingTransport
from tickroute.sources.envelopes import kafka_stream, replay_stream
from tickroute.streaming.jobs import lane_jobs, run_lanes
from tickroute.streaming.lane_job import FAIL, QUARANTINE
from tickroute.workspace import new_run_dir

DEFAULT_BROKER_PORT = 9092


@dataclass(frozen=True)
class Settings:
    bootstrap_servers: str
    lanes: tuple[Lane, ...]
    replay: str | None
    out_dir: str | None
    checkpoint_root: str | None
    on_malformed: str
    dry_run: bool
    max_offsets_per_trigger: int | None
    trigger_seconds: float | None


def bootstrap_address(broker: str) -> str:
    """``host`` or ``host:port`` (comma-separated for several brokers)."""
    out = []
    for part in broker.split(","):
        part = part.strip()
        if not part:
            raise ValueError("empty broker address")
        out.append(part if ":" in part else f"{part}:{DEFAULT_BROKER_PORT}")
    return ",".join(out)


def parse_settings(argv: list[str] | None = None) -> Settings:
    p = argparse.ArgumentParser(prog="tickroute", description=__doc__.splitlines()[0])
    p.add_argument("broker", help="broker address, host or host:port")
    p.add_argument("predict_prefix", help="host prefix of the predict endpoints")
    p.add_argument("tune_prefix", help="host prefix of the tune endpoints")
    p.add_argument("--topics", required=True, help="comma-separated predict topics")
    p.add_argument("--replay", help="read this envelope archive instead of the broker")
    p.add_argument("--out", help="folder for rejects, audit log and receipts")
    p.add_argument("--checkpoints", help="folder for the lanes' checkpoints")
    p.add_argument("--strict", action="store_true", help="fail a lane on a malformed record")
    p.add_argument("--dry-run", action="store_true", help="record requests instead of posting them")
    p.add_argument("--max-offsets-per-trigger", type=int, help="cap records per micro-batch")
    p.add_argument("--trigger-seconds", type=float,
                   help="trigger interval of both lanes (default: each lane's own)")
    a = p.parse_args(argv)
    topics = [t.strip() for t in a.topics.split(",") if t.strip()]
    if not topics:
        p.error("--topics names no topic")
    return Settings(
        bootstrap_servers=bootstrap_address(a.broker),
        lanes=tuple(standard_lanes(topics, a.predict_prefix, a.tune_prefix)),
        replay=a.replay,
        out_dir=a.out,
        checkpoint_root=a.checkpoints,
        on_malformed=FAIL if a.strict else QUARANTINE,
        dry_run=a.dry_run,
        max_offsets_per_trigger=a.max_offsets_per_trigger,
        trigger_seconds=a.trigger_seconds,
    )


def run(spark: SparkSession, s: Settings) -> str:
    """Run both lanes with the given settings; returns the output folder."""
    run_dir = None if (s.out_dir and s.checkpoint_root) else new_run_dir(spark, "app")
    out_dir = s.out_dir or f"{run_dir}/out"
    checkpoints = s.checkpoint_root or f"{run_dir}/checkpoints"
    transport = RecordingTransport() if s.dry_run else HttpTransport()
    staging_ms = HOUR_MS if s.replay else MINUTE_MS
    jobs = lane_jobs(list(s.lanes), out_dir, checkpoints, s.on_malformed, transport, staging_ms=staging_ms)
    if s.replay:
        sources = {lane.name: replay_stream(spark, s.replay) for lane in s.lanes}
    else:
        sources = {
            lane.name: kafka_stream(spark, s.bootstrap_servers, lane.topics,
                                    max_offsets_per_trigger=s.max_offsets_per_trigger)
            for lane in s.lanes
        }
    trigger = {"processingTime": f"{s.trigger_seconds} seconds"} if s.trigger_seconds else None
    run_lanes(spark, sources, jobs, trigger, live=not s.replay)
    return out_dir


def main(argv: list[str] | None = None) -> None:
    settings = parse_settings(argv)
    spark = SparkSession.builder.appName("tickroute").getOrCreate()
    run(spark, settings)


if __name__ == "__main__":
    main()
