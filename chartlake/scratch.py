"""Materialize intermediate results in a directory shared by all executors.

Nothing is kept in executor-local storage, so jobs tolerate executor loss.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chartlake.sources import files

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session on one machine may leave the setting out; Hadoop's own `hadoop.tmp.dir` then
    stands in for it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(
            configured_dir or f"{files.get_hadoop_tmp_dir(spark)}/chartlake"
        )
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active `workspace`, or the scratch root if there is none."""
    return f"{_workspace.get() or get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Provide a temporary directory for intermediate tables and delete it on exit.

    Intended for jobs that write their own output. A DataFrame built inside the block must not be
    used after the block exits.
    """
    workspace_dir = new_scratch_location(spark, "workspace")
    token = _workspace.set(workspace_dir)
    try:
        yield
    finally:
        _workspace.reset(token)
        file_system, path = files.resolve_path(spark, workspace_dir)
        file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint so it can be reused without recomputation."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, **write_options: str) -> DataFrame:
    """Materialize `df` as Parquet so the planner has accurate size statistics.

    A checkpoint inherits its plan's size estimate. With a table, Spark broadcasts a result that is
    actually small. A large one gets its own shuffle, which adaptive query execution requires on
    both sides of a join to split skewed partitions.
    """
    location = new_scratch_location(df.sparkSession, "step")
    df.write.options(**files.NO_CHECKSUM_FILES, **write_options).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize `df` as a bucketed table so joins and aggregations on `key` avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"step_{uuid.uuid4().hex}"
    writer = df.repartition(num_buckets, key).write.options(**files.NO_CHECKSUM_FILES)
    writer.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=new_scratch_location(spark, "step")
    )
    try:
        return spark.table(table_name)
    finally:
        # The catalog entry only supplies bucketing metadata. It is external, so the files remain.
        spark.sql(f"DROP TABLE {table_name}")
