"""The current version of every bar, kept while producers resend them.

Spark keeps one state per broker record seen, so that a record that is landed
again counts once, and one per (lane, key, date) with its newest version.  Both
live in the query's checkpoint: a stopped history goes on where it stopped, and
the order in which records arrive does not matter.  Each micro-batch writes
the bars that it changed, and readers take the newest row of each.

State grows with the records and the bars.  On a cluster, set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider,
which keeps it on the executors' disks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickroute.functions.payload import PRICE_FIELDS
from tickroute.lanes import Lane
from tickroute.operators.records import typed_bars, validate
from tickroute.schema import RECORD_KEY
from tickroute.sources.envelopes import require_timestamps
from tickroute.streaming.lane_job import _write_epoch
from tickroute.workspace import read_written

BAR_KEY = ["lane", "key", "date"]
VALUES = ["quantity", *PRICE_FIELDS]
REST = [*VALUES, "updated_at", "n_versions"]
HISTORY_SCHEMA = (
    "lane string, key int, date string, quantity int, open double, high double, low double, close double, "
    "updated_at timestamp, n_versions long"
)


@dataclass
class BarHistory:
    lanes: list[Lane]
    out_dir: str
    checkpoint_dir: str

    def start(self, source: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Follow a stream of envelopes; by default until all that is there now is taken in."""
        bars = typed_bars(validate(require_timestamps(source), self.lanes), self.lanes)
        # the version is compared field by field: the latest time, then the greatest record
        version = F.struct("timestamp", *RECORD_KEY, *VALUES)
        records = bars.select(*BAR_KEY, *RECORD_KEY, version.alias("version")).dropDuplicates(RECORD_KEY)
        newest = records.groupBy(*BAR_KEY).agg(F.max("version").alias("version"), F.count("*").alias("n_versions"))
        rows = newest.select(*BAR_KEY, *[f"version.{c}" for c in VALUES], F.col("version.timestamp").alias("updated_at"), "n_versions")
        return (
            rows.writeStream.queryName("bar_history")
            .outputMode("update")
            .option("checkpointLocation", self.checkpoint_dir)
            .foreachBatch(lambda changed, epoch: _write_epoch(changed, f"{self.out_dir}/changes", epoch))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per bar: its current version, and how many records have brought one."""
        changes = read_written(spark, f"{self.out_dir}/changes")
        if changes is None:
            return spark.createDataFrame([], HISTORY_SCHEMA)
        newest = changes.groupBy(*BAR_KEY).agg(F.max_by(F.struct(*REST), "epoch").alias("row"))
        return newest.select(*BAR_KEY, "row.*")
