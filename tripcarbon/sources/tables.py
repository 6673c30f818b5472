"""Table storage: partitioned Parquet writes, typed read-back and a shared work folder.

Tables are plain Parquet folders partitioned Hive-style. A full refresh
overwrites the folder; a partial refresh overwrites only the partitions its
rows touch (dynamic partition overwrite). Writing a stage and reading it
back also cuts the lineage, so a lost executor recomputes from the last
written table, not from the raw files.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh temporary folder,
    which is then also set as its checkpoint folder.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tripcarbon-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    For small intermediates read by several branches of one report: without
    it each branch would recompute the whole input pipeline. The eager,
    reliable checkpoint runs one job, writes to ``spark.checkpoint.dir`` and
    cuts the lineage, so a lost executor reads the files instead of
    recomputing from the raw data.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/tripcarbon/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite", gather: bool = True) -> None:
    """Write ``df`` as Parquet, partitioned by ``partition_by``; overwrite replaces the whole table.

    ``gather=False`` saves a shuffle where each task has the rows of few partitions already.
    """
    if partition_by and gather:
        # Gathers each partition's rows in few tasks and splits large ones, instead of a file per task and folder.
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions that ``df`` has rows for; the others stay as they were."""
    _overwrite(df.hint("rebalance", *partition_by), path, partition_by)


def _overwrite(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], keys: Sequence[tuple]) -> None:
    """Replace the partitions ``keys`` by the rows of ``df``; those without rows become empty."""
    observed = Observation()
    is_key = lambda key: reduce(and_, [F.col(c) == F.lit(v) for c, v in zip(partition_by, key)])
    counts = [F.count_if(is_key(key)).alias(f"rows_{i}") for i, key in enumerate(keys)]
    # Counted after the shuffle: adaptive execution drops whatever lies before one without rows, counts too.
    _overwrite(df.hint("rebalance", *partition_by).observe(observed, *counts), path, partition_by)
    rest = T.StructType([f for f in df.schema.fields if f.name not in partition_by])
    for i, key in enumerate(keys):
        if not observed.get.get(f"rows_{i}"):
            folder = "/".join(f"{c}={v}" for c, v in zip(partition_by, key))
            df.sparkSession.createDataFrame([], rest).write.mode("overwrite").parquet(f"{path}/{folder}")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with fixed types, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


STAGE_SCHEMA = "stage string, settings string, done boolean, at bigint"


def completed_stages(spark: SparkSession, manifest: str, settings: str) -> set[str]:
    """Stages whose last start, recorded in a run's manifest table, had these settings and was completed."""
    try:
        rows = spark.read.schema(STAGE_SCHEMA).parquet(manifest).groupBy("stage").agg(F.max_by(F.struct("settings", "done"), "at").alias("last"))
        return {r.stage for r in rows.collect() if r.last.done and r.last.settings == settings}
    except AnalysisException:
        return set()


def mark_stage(spark: SparkSession, manifest: str, stage: str, settings: str, done: bool) -> None:
    """Append to the manifest that a stage is about to write its tables, or has written them."""
    row = spark.createDataFrame([(stage, settings, done, time.time_ns())], STAGE_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(manifest)
