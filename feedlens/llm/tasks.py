"""Helpers for running this package's Python code in Spark tasks on size-limited Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedlens.functions.columns import ColumnOrName, as_column
from feedlens.session import configure_session
from feedlens.sources.files import resolve_hadoop_path
from feedlens.sources.scratch import create_scratch_dir

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_CODE_ARCHIVE_NAME = "feedlens-code.zip"

_distribution_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size in bytes and make this package importable on the executors."""
    configure_session(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    with _distribution_lock:
        is_distributed = any(
            name.endswith(_CODE_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        )
        # A package imported from an archive was already submitted with the application.
        if package_dir.is_dir() and not is_distributed:
            _distribute_package(spark, package_dir)
    return spark


def _distribute_package(spark: SparkSession, package_dir: Path) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    file_system, archive_path = resolve_hadoop_path(
        spark, f"{create_scratch_dir(spark)}/{_CODE_ARCHIVE_NAME}"
    )
    output = file_system.create(archive_path)
    try:
        output.write(buffer.getvalue())
    finally:
        output.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(archive_path).toString())


def make_batched_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to each row of a batch."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array([function(*row) for row in rows], arrow_type)

    return F.arrow_udf(process_batch, spark_type)


def text_or_empty(text_col: str) -> Column:
    """Sanitize text for Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def text_bytes(text: ColumnOrName) -> Column:
    """Cast text to UTF-8 bytes, preserving nulls."""
    return as_column(text).cast("string").cast("binary")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    The struct is evaluated once per row because later filters are not pushed below the generator.
    """
    fields = F.inline(F.array(struct_col))
    return df.drop(*df.select(fields).columns).select("*", fields)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a join key that identifies a document across scans, even with null or duplicate ids."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"))


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Combine numeric arrays into a single Arrow list array."""
    offsets = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
