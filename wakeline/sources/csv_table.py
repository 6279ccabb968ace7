"""Read CSV files that share a header into a single DataFrame, keeping all columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions.text import MISSING_TOKENS, TYPES, type_rank
from wakeline.scaling.ordered import with_offsets
from wakeline.scaling.skew import join_lookup, get_task_count
from wakeline.scaling.workspace import materialize, new_folder
from wakeline.sources.csv_records import Dialect, Records, read_records
from wakeline.sources.versions import create_folder_exclusive, concat_part_files

# DataFrame libraries export their row index with an empty column name.
UNNAMED_COLUMN = "source_index"
# Null markers written by those libraries, in addition to the ones data providers use.
_MISSING = (*MISSING_TOKENS, "N/A", "nan", "NULL", "#N/A", "<NA>")
_SPLIT = ["_path", "_block"]


def read_reports_csv(
    spark: SparkSession,
    path: str,
    identity: str = "row_id",
    *,
    codes: Sequence[str] = (),
    schema: StructType | str | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read a CSV file with a header, or a folder of them. Quoted values may span lines.

    Empty values and null markers such as ``NA`` become null in every column. A column is inferred
    as numeric if all its remaining values fit a numeric type, and as string otherwise.

    Args:
        identity: Row ID column. If the files lack it, it is added as a row number in file order.
        codes: Columns to keep as trimmed strings, so that ``007`` does not become ``7``.
        schema: Types for some or all columns, matched by name. Values that fail to cast are null.
        options: CSV options such as ``sep``, ``quote``, ``escape``, ``encoding`` and ``nullValue``.
    """
    records = read_records(spark, path, Dialect.of(options or {}))
    return records_to_dataframe(records, identity, codes=codes, schema=schema)


def records_to_dataframe(
    records: Records,
    identity: str = "row_id",
    *,
    codes: Sequence[str] = (),
    schema: StructType | str | None = None,
) -> DataFrame:
    """Apply column names and types to parsed records, as described in :func:`read_reports_csv`."""
    header, df = records.header, records.rows
    fields = (F.col("values")[f"c{i}"] for i in range(len(header)))
    raw_cols = dict(
        zip(column_names(header), (F.when(~v.isin(*_MISSING), v) for v in fields))
    )
    trimmed = {name: _nullify_missing(F.trim(col)) for name, col in raw_cols.items()}
    name_lookup = {name.lower(): name for name in raw_cols}

    code_names = (
        name_lookup[name.lower()] for name in codes if name.lower() in name_lookup
    )
    typed = {name: trimmed[name] for name in code_names}
    for field in (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ) or ():
        if field.name.lower() not in name_lookup:
            raise ValueError(
                f"the schema names {field.name!r}, which is not in {list(raw_cols)}"
            )
        name = name_lookup[field.name.lower()]
        typed[name] = raw_cols[name].try_cast(field.dataType)
    typed |= _cast_numeric_columns(
        df, {name: trimmed[name] for name in raw_cols if name not in typed}
    )
    id_cols = (
        [] if identity.lower() in name_lookup else [F.col("number").alias(identity)]
    )
    return df.select(
        *id_cols, *(v.alias(name) for name, v in (raw_cols | typed).items())
    )


def quarantined(records: Records) -> DataFrame:
    """Return the ``file_name``, ``row_id``, ``reason`` and ``raw_line`` of quarantined records."""
    encoded_name = F.replace(
        F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return records.unclosed.select(
        F.url_decode(encoded_name).alias("file_name"),
        F.col("number").alias("row_id"),
        F.lit("unclosed_quote").alias("reason"),
        F.col("line").alias("raw_line"),
    )


def column_names(header: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Return unique column names, suffixing duplicate or reserved ones with ``_2``, ``_3``, etc."""
    seen = {name.lower() for name in reserved}
    names = []
    for raw_name in header:
        name = base_name = raw_name.strip().replace("`", "'") or UNNAMED_COLUMN
        suffix = 1
        while name.lower() in seen:
            suffix += 1
            name = f"{base_name}_{suffix}"
        seen.add(name.lower())
        names.append(name)
    return names


def restore_file(archive: DataFrame, header: str, folder: str) -> None:
    """Write a table of ``record_no`` and ``raw_record`` as a single CSV file in a new folder.

    Records are range-partitioned, sorted and written in parallel to the shared folder, where the
    part files are left in place. Only the final concatenation is serial.
    """
    spark = archive.sparkSession
    parts_dir = new_folder(spark, "records")
    n_tasks = get_task_count(spark, archive.count())
    sorted_df = archive.repartitionByRange(n_tasks, "record_no").sortWithinPartitions(
        "record_no"
    )
    sorted_df.select("raw_record").write.text(parts_dir, compression="none")
    create_folder_exclusive(spark, folder)
    concat_part_files(spark, parts_dir, f"{header}\n".encode(), f"{folder}/records.csv")


def number_in_file_order(df: DataFrame, id_col: str) -> DataFrame:
    """Add a zero-based row number to a file scan, with files ordered by name.

    Spark reads large files in splits. Rows are numbered within each split, then offset by the row
    count of all preceding splits.
    """
    rows = materialize(
        df.select(
            "*",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_read"),
        )
    )
    splits = rows.groupBy(*_SPLIT).agg(
        F.count("*").alias("_size"), F.min("_read").alias("_first_read")
    )
    offsets = with_offsets(splits, _SPLIT, _start=F.col("_size"))
    row_id = F.col("_start") + F.col("_read") - F.col("_first_read")
    return join_lookup(rows, offsets, _SPLIT).select(
        *map(_column, df.columns), row_id.alias(id_col)
    )


def _cast_numeric_columns(
    df: DataFrame, columns: dict[str, Column]
) -> dict[str, Column]:
    """Return casts for the all-numeric columns. A single ``NA`` defeats Spark's own inference."""
    ranks = (
        df.agg(*(F.max(_infer_type_rank(v)) for v in columns.values())).first()
        if columns
        else ()
    )
    return {
        name: col.cast(TYPES[rank])
        for (name, col), rank in zip(columns.items(), ranks)
        if rank is not None and TYPES[rank] != "string"
    }


def _infer_type_rank(value: Column) -> Column:
    """Like :func:`type_rank`, but rank infinities as double and integers over 64 bits as string."""
    rank = type_rank(value)
    is_infinite = value.rlike(r"(?i)\A[+-]?inf(?:inity)?\z")
    overflows_bigint = value.rlike(r"\A[+-]?\d{19,}\z") & (
        rank == TYPES.index("double")
    )
    return (
        F.when(is_infinite, TYPES.index("double"))
        .when(overflows_bigint, TYPES.index("string"))
        .otherwise(rank)
    )


def _nullify_missing(value: Column) -> Column:
    return F.when(~F.lower(value).isin([token.lower() for token in _MISSING]), value)


def _column(name: str) -> Column:
    return F.col(f"`{name}`")
