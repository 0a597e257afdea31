"""Scratch space on storage shared by all executors.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.text import quoted
from panelspark.sources.files import SharedPath

_SETUP_LOCK = threading.Lock()
_STAGED_PATHS: ContextVar[list[SharedPath]] = ContextVar("staged")


def shared_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. ``spark.checkpoint.dir`` is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir and urlparse(configured_dir).path not in current_dir
        ):
            sc.setCheckpointDir(configured_dir or _local_scratch_root(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _local_scratch_root(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    root = tempfile.mkdtemp(prefix="panelspark-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def new_scratch_path(spark: SparkSession, prefix: str = "output") -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def require_empty_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` or a new scratch path for a one-off job. Fail fast if the directory is not empty."""
    if output_dir and SharedPath(spark, output_dir).names():
        raise FileExistsError(
            f"{output_dir} is not empty; give each run its own output folder"
        )
    return output_dir or new_scratch_path(spark)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table. Existing data at the path is never overwritten."""
    df.write.partitionBy(*partition_by).parquet(path)


def write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back with the original schema and column order."""
    write_table(df, path, partition_by)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, for repeated scans that benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "stage")
    staged_df = write_and_read_back(df, path)
    if (staged_paths := _STAGED_PATHS.get(None)) is not None:
        staged_paths.append(SharedPath(df.sparkSession, path))
    return staged_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the scope. Write out any results needed later."""
    staged_paths: list[SharedPath] = []
    token = _STAGED_PATHS.set(staged_paths)
    try:
        yield
    finally:
        _STAGED_PATHS.reset(token)
        for path in staged_paths:
            path.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage and preserving its partitioning."""
    shared_root(df.sparkSession)
    return df.checkpoint()
