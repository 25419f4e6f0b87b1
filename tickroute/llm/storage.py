"""Intermediate results written to the shared folder and read back.

A written table cuts the lineage: a lost executor costs the tasks at hand, not
the steps before.  Tables go under ``spark.checkpoint.dir``, one new folder
for each, and stay there until that folder's own clean-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickroute.workspace import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
