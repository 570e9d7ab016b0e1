"""Helpers for running NumPy code on size-limited Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import files

#: Texts are processed in slices of about this many bytes to limit memory use per task.
SLICE_BYTES = 2 << 20

#: Maximum size of the Arrow batches sent to Python workers, unless already set on the session.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

_PACKAGE = Path(__file__).resolve().parent.parent

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def configure_executors(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to executors, which may not have it installed."""
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, str(_BATCH_BYTES)))
    if spark.sparkContext in _initialized_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
            )
    path = f"{files.create_scratch_folder(spark)}/{files.generate_unique_name()}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _initialized_contexts.add(spark.sparkContext)


def map_text_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` on slices holding about ``SLICE_BYTES`` of ``text``, or one oversized text."""

    def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (batch[rows] for rows in _slice_texts(batch["text"]))

    configure_executors(df.sparkSession)
    return df.mapInArrow(lambda batches: map_fn(slice_batches(batches)), schema)


def make_text_udf(
    spark: SparkSession,
    fn_factory: Callable[[], Callable[[pa.Array], Sequence]],
    return_type: str,
) -> Callable[[str], Column]:
    """Create an Arrow UDF for a text column.

    Each task calls ``fn_factory`` once and applies the returned function to every slice.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = fn_factory()
        for texts in batches:
            yield pa.concat_arrays(
                [pa.array(compute(texts[rows])) for rows in _slice_texts(texts)]
            )

    configure_executors(spark)
    return F.arrow_udf(apply, return_type)


def _slice_texts(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices with a total size of at most ``limit``. Oversized items get their own."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        cutoff = np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
        stop = max(int(cutoff), start + 1)
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each flattened element's parent index and position within its list."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
