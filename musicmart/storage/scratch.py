"""Intermediate results, stored in the cluster's shared folder to survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from musicmart.session import is_local_mode, parallelism
from musicmart.storage.location import Location, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARTITIONS_PER_OUTPUT_FILE = 32


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a session on one machine may leave it unset, and then gets a temporary folder for as long as the program runs.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="musicmart-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return Location(spark, folder)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return a job's output location: ``output_dir`` if given, otherwise a new subfolder of the shared folder."""
    if output_dir is not None:
        return Location(spark, output_dir)
    return ManagedFolder(get_shared_folder(spark), "musicmart-output").location


def reduce_output_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a table much smaller than the job's input to avoid one small file per shuffle partition.

    The file count is at least one per core and scales with the shuffle partition count. Round-robin partitioning
    depends on each row's bytes, so retried tasks must produce identical rows: sort any array collected by an aggregate.
    """
    num_tasks = parallelism(rows.sparkSession)
    num_files = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        num_tasks // _PARTITIONS_PER_OUTPUT_FILE,
    )
    return rows.repartition(num_files) if num_files < num_tasks else rows


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, with stable partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up shuffle files when each query ends instead of waiting for garbage collection.

    A job that persists each step then only needs disk space for its largest step, rather than all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


class ScratchTables:
    """Temporary Parquet tables for an iterative job, deleted when the ``with`` block exits.

    A checkpoint inherits its source plan's size estimate, which grows without bound over repeated joins. A table is
    planned using its actual size, so joins get cheaper as the data shrinks.

    If ``narrow`` is set, :func:`reduce_output_partitions` is applied before each write.
    """

    def __init__(self, spark: SparkSession, narrow: bool = False):
        self._narrow = narrow
        self._folder = ManagedFolder(get_shared_folder(spark), "musicmart-scratch")

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def save(self, rows: DataFrame) -> DataFrame:
        path = ManagedFolder(self._folder.location, "table").location.uri
        (reduce_output_partitions(rows) if self._narrow else rows).write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
