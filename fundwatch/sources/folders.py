"""File system utilities and intermediate table storage on the cluster's shared storage.

Intermediate tables are written as Parquet under ``spark.checkpoint.dir``. Unlike cached blocks
they survive executor loss, and unlike a checkpointed plan they give the optimizer accurate size
statistics for planning downstream joins.
"""

import tempfile
from collections import defaultdict
from collections.abc import Iterable
from contextlib import closing
from functools import cache, reduce
from itertools import chain, count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTS_PER_MERGE = 8
ROWS_PER_FILE = 125_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="fundwatch-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/fundwatch/{label}-{uuid4().hex}"


def materialize(table: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files are kept, as they back the result."""
    return _write_and_read_back(table, new_scratch_path(table.sparkSession, label))


class Scratch:
    """A temporary folder for a job's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, path = _get_fs_and_path(self._spark, self._own_folder)
        file_system.delete(path, True)

    def save(self, table: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, truncating its lineage."""
        return _write_and_read_back(table, f"{self._own_folder}/{uuid4().hex}")

    def save_for_shuffle(self, table: DataFrame) -> DataFrame:
        """Like ``save``, but limit the rows per read task regardless of compression ratio.

        A wide shuffle buffers a task's entire input in memory, but Spark sizes tasks by bytes on
        disk. The default file open cost limits a task to 32 files, so capping rows per file also
        caps rows per task.
        """
        folder = f"{self._own_folder}/{uuid4().hex}"
        return _write_and_read_back(table, folder, maxRecordsPerFile=ROWS_PER_FILE)

    def save_all(self, parts: Iterable[DataFrame], schema: StructType) -> DataFrame:
        """Materialize any number of DataFrames sequentially and return their union."""
        folder = f"{self._own_folder}/{uuid4().hex}"
        file_system, path = _get_fs_and_path(self._spark, folder)
        file_system.mkdirs(path)
        for part in parts:
            part.write.mode("append").parquet(folder)
        return self._spark.read.schema(schema).parquet(folder)


class AppendOnlyScratchTable:
    """A scratch table that an iterative job reads and appends to on every iteration.

    Uses tiered compaction: every ``parts_per_merge`` parts in a tier are merged into one part in
    the next. After n appends, a read opens O(log n) folders and each row has been rewritten
    O(log n) times.
    """

    def __init__(
        self,
        scratch: Scratch,
        initial_df: DataFrame,
        parts_per_merge: int = PARTS_PER_MERGE,
    ):
        if parts_per_merge < 2:
            raise ValueError("A merge needs at least two parts")
        self._scratch = scratch
        self._parts_per_merge = parts_per_merge
        self._parts_by_age = defaultdict(list, {0: [initial_df]})

    def add(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return a materialized copy of only those rows."""
        appended_df = part = self._scratch.save(rows)
        for tier in count():
            self._parts_by_age[tier].append(part)
            if len(self._parts_by_age[tier]) < self._parts_per_merge:
                return appended_df
            part = self._scratch.save(
                reduce(DataFrame.unionByName, self._parts_by_age.pop(tier))
            )

    def read(self) -> DataFrame:
        """Return all rows currently in the table."""
        return reduce(DataFrame.unionByName, chain(*self._parts_by_age.values()))


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    file_system, marker = _get_fs_and_path(spark, f"{folder}/_SUCCESS")
    return file_system.exists(marker)


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def _write_and_read_back(table: DataFrame, folder: str, **options: int) -> DataFrame:
    table.write.options(**options).parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location, so any storage scheme is supported."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
