"""Where the tables of one data set live.

A data set is a folder holding one parquet table per name:
``envelopes`` (the broker archive), ``lanes`` (lane settings) and
``host_outages`` (reported endpoint faults).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickroute.lanes import Lane, lanes_from_table
from tickroute.schema import ENVELOPE_SCHEMA


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """The envelope archive, read with the fixed envelope schema (no inference)."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(root, "envelopes"))


def read_lanes(spark: SparkSession, root: str) -> list[Lane]:
    return lanes_from_table(read_table(spark, root, "lanes"))


def read_outages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "host_outages")
