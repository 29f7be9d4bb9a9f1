"""Store intermediate results and small JSON files on the cluster's shared file system.

Lineage is truncated only by writing to `spark.checkpoint.dir`, so the data survives executor loss.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from lintel.errors import LintelError, MissingInputError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return `path`, or raise `MissingInputError` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found at {path}")
    return path


def write_json(spark: SparkSession, path: str, data: Any) -> None:
    """Write a small object, such as model state, to a JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(data).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str, description: str) -> Any:
    """Read a file written by `write_json`. A partially written file is treated as missing."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, require_path(spark, path, description)
    )
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError as error:
        raise MissingInputError(f"{description} at {path} is incomplete") from error
    finally:
        stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise LintelError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="lintel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique subdirectory of the shared directory. It is deleted when the application exits."""
    path = f"{get_shared_dir(spark).rstrip('/')}/lintel-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint. Startup overhead is low, which suits aggregates and lookup tables."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on executor disks within the block. Suits a few large rows, and evicts nothing from memory."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch Parquet table. Scans are fast, which suits tables with one row per home."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/table"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
