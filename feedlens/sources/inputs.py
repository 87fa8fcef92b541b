"""Batch and streaming readers for the service's input tables."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import configure_session
from feedlens.sources.schemas import INPUT_TABLES


def read_files(
    spark: SparkSession, path: str, table: str, fmt: str = "parquet"
) -> DataFrame:
    """Read the file or directory at ``path`` with the schema of the input table ``table``."""
    return (
        configure_session(spark).read.schema(INPUT_TABLES[table]).format(fmt).load(path)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new files at ``path`` with the schema of the input table ``table``."""
    reader = configure_session(spark).readStream.schema(INPUT_TABLES[table]).format(fmt)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Pass the path as a glob so the source accepts a single file as well as a directory.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return reader.load(f"{parent}{separator}{{{basename}}}")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the input table ``<data_dir>/<table>.parquet``."""
    return read_files(spark, f"{data_dir}/{table}.parquet", table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables from ``data_dir``, in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the input table ``<data_dir>/<table>.parquet`` as a stream."""
    return stream_files(spark, f"{data_dir}/{table}.parquet", table)
