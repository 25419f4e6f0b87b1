"""Session settings the jobs are designed for.

``tune_session`` applies them to a running session, only where the cluster
has not set a value already, so a deployment's own choices win:

* adaptive execution with partition coalescing and skew-join splitting, so
  shuffle partitions are sized from the data at run time;
* UTC as the session time zone: batch intervals, minutes, hours and record
  dates are all UTC;
* a shuffle-partition count scaled to the cores (AQE coalesces small ones);
* Arrow for the Python sink's batches.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target input per task when reading the archive; parquet row groups larger
# than this are still read whole.
MAX_PARTITION_BYTES = 256 * 1024 * 1024


def recommended_conf(total_cores: int) -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(max(8, 3 * int(total_cores))),
        "spark.sql.files.maxPartitionBytes": str(MAX_PARTITION_BYTES),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def tune_session(spark: SparkSession, total_cores: int | None = None) -> dict[str, str]:
    """Apply :func:`recommended_conf` where unset; returns what was set."""
    cores = total_cores or spark.sparkContext.defaultParallelism
    configured = dict(spark.sparkContext.getConf().getAll())
    applied = {}
    for key, value in recommended_conf(cores).items():
        if key not in configured:
            spark.conf.set(key, value)
            applied[key] = value
    return applied
