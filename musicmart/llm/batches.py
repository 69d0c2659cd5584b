"""Run vectorized code on the executors, slicing text batches to bound worker memory usage."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Value = TypeVar("Value")

SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 128
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def broadcast_value(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value of bounded size. Each worker deserializes it once and caches it across tasks."""
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["packed"])
        return cache["value"]

    return get_value


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few slices unless already configured. The JVM and Python both hold copies of a batch."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * SLICE_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose ``sizes`` sum to at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func(texts, *cols)`` as an Arrow UDF, one slice at a time. Individual texts are never split."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in text_slices(batch.field(0), slice_bytes):
                yield func(*batch[row_slice].flatten())

    inputs = (
        column.alias(f"input_{index}")
        for index, column in enumerate([sanitize_text(text), *cols])
    )
    return process_batches(F.struct(*inputs))


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map ``func`` over slices of ``df``, which must have a ``text`` column. ``func`` may return any number of rows."""
    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", sanitize_text()).mapInArrow(
        lambda batches: map(func, split_batches(batches)), schema
    )


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, slice_bytes
    )
