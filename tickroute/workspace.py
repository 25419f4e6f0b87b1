"""Folders for checkpoints, audit tables and other job output.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir`` (every executor can reach it), never under a
machine-local temporary folder.  Each run gets its own new sub-folder unless
the caller passes an explicit one, for instance to resume on a checkpoint.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Compression of the large tables that jobs write; bars and bodies repeat the same field names.
TABLE_CODEC = "zstd"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs keep checkpoints and audit tables there"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/tickroute/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def read_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """A job's own table, or None while it holds no file; any other fault is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_folders(spark: SparkSession, path: str, folders: Iterable[str]) -> DataFrame:
    """Some partition folders of a job's own table, without listing the others."""
    return spark.read.option("basePath", path).parquet(*(f"{path}/{folder}" for folder in folders))
