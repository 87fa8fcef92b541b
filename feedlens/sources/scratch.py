"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, survives the loss of any executor, and gives the optimizer real
sizes to choose joins by. Every folder made here has a new random name and is removed when the
application ends, if not before.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feedlens.session import is_local
from feedlens.sources.files import resolve_hadoop_path

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_tables: ContextVar[list["ScratchTable"]] = ContextVar("scoped_tables")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedlens-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the application exits."""
    scratch_dir = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/feedlens-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


class ScratchTable:
    """An intermediate table that keeps only its latest version, such as iteration state."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: str | None = None
        self.metrics: dict = {}
        _scoped_tables.get([]).append(self)

    def write(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Write and return a new version. The previous one is deleted and can no longer be read.

        The aggregates in ``metrics`` are observed during the write, without a second pass, and
        stored in :attr:`metrics`.
        """
        scratch_dir = create_scratch_dir(self._spark)
        if metrics:
            observation = Observation()
            metric_cols = [metric.alias(name) for name, metric in metrics.items()]
            rows.observe(observation, *metric_cols).write.mode("append").parquet(
                scratch_dir
            )
            self.metrics = observation.get
        else:
            rows.write.mode("append").parquet(scratch_dir)
        self.discard()
        self._folder = scratch_dir
        return self._spark.read.schema(rows.schema).parquet(scratch_dir)

    def discard(self) -> None:
        """Delete the latest version written by this instance."""
        if self._folder is not None:
            fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)
            self._folder = None


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table so later steps read it instead of recomputing it."""
    return ScratchTable(rows.sparkSession).write(rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block.

    This keeps a long-running application from filling the shared directory. Results must be
    written out or collected before the block exits.
    """
    token = _scoped_tables.set([])
    try:
        yield
    finally:
        for table in _scoped_tables.get():
            table.discard()
        _scoped_tables.reset(token)
