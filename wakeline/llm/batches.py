"""Apply NumPy and Arrow functions to a column in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
CHUNK_BYTES = 3 << 20
# Per-row overhead added to each value's size, so chunks of tiny values have a bounded row count.
ROW_BYTES = 256


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build a ragged array from flat values and row lengths."""
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Return a byte view of an Arrow string or binary array, which must not contain nulls."""
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(values, bounds - bounds[0])

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.bounds)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), self.lengths()
        )

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows."""
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row. They must be aligned element-wise with ``values``."""
        dtype = np.result_type(terms, np.int64)
        totals = np.zeros((len(self.bounds) - 1, *terms.shape[1:]), dtype)
        non_empty = self.lengths() > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.BinaryArray:
        """Return the rows as an Arrow binary array without copying the values."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def to_arrow(self) -> pa.ListArray:
        """Return the rows as an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


class WorkerSingleton:
    """An object built lazily once per Python worker and reused, with its caches, across tasks.

    The arguments are broadcast, so their size must not depend on the corpus.
    """

    def __init__(self, factory: Callable[..., Any], *args: Any) -> None:
        payload = cloudpickle.dumps((factory, args))
        self._slot = SparkSession.active().sparkContext.broadcast({"recipe": payload})

    def get(self) -> Any:
        """Return this worker's instance, creating it on first access."""
        cache = self._slot.value
        if "built" not in cache:
            factory, args = cloudpickle.loads(cache["recipe"])
            cache["built"] = factory(*args)
        return cache["built"]


def chunk_slices(sizes: np.ndarray, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into contiguous slices of at most ``max_bytes``, excluding each one's first row."""
    end_offsets = np.cumsum(np.asarray(sizes, np.int64) + ROW_BYTES)
    start_rows = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1)).tolist()
    return [
        slice(start, end) for start, end in pairwise([*start_rows, len(end_offsets)])
    ]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    Each task holds several off-heap copies of a batch, which can be up to 64 MB by default.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks without splitting any text. Nulls become empty strings."""
    for row_slice in chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    ):
        yield row_slice, texts[row_slice].cast(pa.string()).fill_null("")


def map_texts(
    text_col: str,
    schema: str,
    kernel: Callable[[pa.StringArray], Sequence[Any]],
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to each chunk of a text column and return its outputs as a struct column.

    Only the text column is serialized to Python; the other columns stay in the JVM.
    """
    limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch, chunk_bytes):
                columns = zip(kernel(texts), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Workers are reused across tasks, and the next task may need this memory outside Arrow.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer doesn't copy the UDF into every filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitize_utf8(text_col)
    )
