"""Second chance for rejected records that only white space has damaged.

Producers that pad a key, write a tab for a space or end a line in ``\\r`` get
their records quarantined.  Once the white space is put right many of them are
valid, and their bars are posted as requests of their own.  A ledger beside the
quarantine table names the records that were sent, so a second run sends only
what is new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.functions.text import decode_utf8
from tickroute.lanes import Lane
from tickroute.operators.records import request_bars
from tickroute.operators.requests import GROUP_KEY, group_requests
from tickroute.plans.common import inputs
from tickroute.plans.stages import quarantine_rejects
from tickroute.schema import ENVELOPE_COLUMNS, RECORD_KEY, REQUEST_COLUMNS
from tickroute.sinks.http import RecordingTransport, deliver
from tickroute.workspace import new_run_dir, read_written


def white_space_repaired(text: Column) -> Column:
    """Bytes of text with every run of Unicode white space as one space and none at the ends."""
    return F.trim(F.regexp_replace(decode_utf8(text), r"\p{IsWhite_Space}+", " ")).cast("binary")


def redrive(rejects: DataFrame, lanes: list[Lane], ledger_dir: str, transport) -> DataFrame:
    """Post the repairable records of ``rejects`` that were not sent before; returns the requests.

    ``rejects`` has the envelope columns.  ``ledger_dir`` keeps, for each run, the
    bars taken up (``bars``), the requests with their receipts (``receipts``)
    and the records whose request was answered with 200 (``sent``).  If a
    run is lost between posting and noting that, the next one posts again.
    """
    spark = rejects.sparkSession
    run = uuid.uuid4().hex
    sent = read_written(spark, f"{ledger_dir}/sent")
    waiting = rejects if sent is None else rejects.join(sent.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    repaired = waiting.select(*ENVELOPE_COLUMNS).withColumns({c: white_space_repaired(F.col(c)) for c in ("key", "value")})
    bars = _written(request_bars(repaired, lanes), f"{ledger_dir}/bars/run={run}")
    receipts = _written(deliver(group_requests(bars, lanes), transport), f"{ledger_dir}/receipts/run={run}")
    delivered = receipts.where("status = 200").select(*GROUP_KEY)
    bars.join(delivered, GROUP_KEY, "left_semi").select("lane", *RECORD_KEY).distinct().write.mode("append").parquet(f"{ledger_dir}/sent")
    return receipts.select(*REQUEST_COLUMNS)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine_state(rejects: DataFrame, ledger_dir: str) -> DataFrame:
    """The quarantine table with ``redriven``: whether the record was repaired and sent."""
    sent = read_written(rejects.sparkSession, f"{ledger_dir}/sent")
    if sent is None:
        return rejects.withColumn("redriven", F.lit(False))
    marks = sent.select(*RECORD_KEY).distinct().withColumn("redriven", F.lit(True))
    return rejects.join(marks, RECORD_KEY, "left").withColumn("redriven", F.coalesce("redriven", F.lit(False)))


def redrive_repaired_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The requests made of quarantined records after repairing their white space."""
    _, lanes = inputs(spark, root)
    run = new_run_dir(spark, "redrive")
    rejects = _written(quarantine_rejects(spark, root), f"{run}/rejects")
    return redrive(rejects, lanes, f"{run}/ledger", RecordingTransport())
