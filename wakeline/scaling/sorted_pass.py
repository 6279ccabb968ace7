"""Stream sorted partitions through a Python UDF, leaving unused columns in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

Batches = Iterator[pa.RecordBatch]
Tables = Iterator[pa.Table]

ROW_INDEX_COLUMN = "_place"
_OUTPUT_COLUMN = "_made"
_MAX_BATCH_ROWS = 1 << 15


def assign_group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Assign a zero-based group ID to each run of equal keys in a sorted table."""
    is_group_start = np.zeros(table.num_rows, dtype=bool)
    for key in keys:
        is_group_start[1:] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
    return np.cumsum(is_group_start)


def map_in_order(
    df: DataFrame,
    input_columns: Iterable[str],
    transform: Callable[[Tables], Tables],
    output_types: dict[str, pa.DataType],
) -> DataFrame:
    """Apply ``transform`` to each partition, adding or replacing the columns in ``output_types``.

    ``transform`` receives only the ``input_columns`` that exist (at least two are required) and a
    row index in ``ROW_INDEX_COLUMN``. It may buffer or drop rows, but must not reorder them. All
    other columns are buffered in a spillable JVM queue, and Spark can still prune them.
    """
    requested_columns, result_type = set(input_columns), pa.struct(output_types)
    column_names = [name for name in df.columns if name in requested_columns]

    def process_partition(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        n_read = n_emitted = 0

        def iter_indexed_tables() -> Tables:
            nonlocal n_read
            for columns in batches:
                n_read += len(columns[0])
                row_indices = np.arange(n_read - len(columns[0]), n_read)
                yield pa.table(
                    [*columns, row_indices], [*column_names, ROW_INDEX_COLUMN]
                )

        for table in filter(len, transform(iter_indexed_tables())):
            row_indices = table[ROW_INDEX_COLUMN].to_numpy() - n_emitted
            results = (
                table.select(list(output_types)).to_struct_array().combine_chunks()
            )
            yield from _scatter_results(results, row_indices, row_indices[-1] + 1)
            n_emitted += int(row_indices[-1]) + 1
        yield from _scatter_results(
            pa.nulls(1, result_type), np.arange(0), n_read - n_emitted
        )

    # Marking the UDF nondeterministic blocks filter pushdown; the null filter blocks limit pushdown.
    transform_udf = F.arrow_udf(
        process_partition, from_arrow_type(result_type)
    ).asNondeterministic()
    result_df = df.select(
        "*", transform_udf(*column_names).alias(_OUTPUT_COLUMN)
    ).where(F.col(_OUTPUT_COLUMN).isNotNull())
    return (
        result_df.drop(*output_types)
        .select("*", f"{_OUTPUT_COLUMN}.*")
        .drop(_OUTPUT_COLUMN)
    )


def _scatter_results(
    results: pa.Array, row_indices: np.ndarray, n_rows: int
) -> Iterator[pa.Array]:
    """Yield ``n_rows`` rows in batches: results at the ascending ``row_indices``, nulls elsewhere."""
    for start in range(0, n_rows, _MAX_BATCH_ROWS):
        take_indices = np.full(min(_MAX_BATCH_ROWS, n_rows - start), -1)
        first, end = np.searchsorted(row_indices, [start, start + len(take_indices)])
        take_indices[row_indices[first:end] - start] = np.arange(first, end)
        yield results.take(pa.array(take_indices, mask=take_indices < 0))


def pack(table: pa.Table | None) -> bytes | None:
    """Serialize a small table to Arrow IPC bytes for storage in a binary column."""
    if table is None:
        return None
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes | None) -> pa.Table | None:
    """Deserialize a table serialized by :func:`pack`."""
    return None if packed is None else pa.ipc.open_stream(packed).read_all()
