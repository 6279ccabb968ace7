"""Parallel CSV record reader with support for multiline quoted values.

Spark's ``multiLine`` reader assigns each file to a single task. This module instead reads files in
splits, as plain text lines. The first pass computes how many records start in each split and
whether it ends inside quotes, for both possible start states (outside and inside quotes). Folding
these small summaries per file produces a table with the actual start state of every split, which
the second pass uses to number the records. That pass needs no shuffle unless the table is too
large to broadcast.

An unclosed quote would consume the following records and invert the quote state from there on.
*Recovery* mode therefore allows a multiline value only if the rest of its record is well-formed:
every quote either encloses a whole field or is escaped. Otherwise the line that opened the value
is quarantined, and the next line starts a new record. Because this can depend on later splits,
each split also reports whether a quoted value continuing into it would be malformed.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, groupby, pairwise, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.scaling.look_ahead import LookAhead
from wakeline.scaling.ordered import with_offsets
from wakeline.scaling.skew import Lookup
from wakeline.scaling.sorted_pass import (
    ROW_INDEX_COLUMN,
    Batches,
    Tables,
    assign_group_ids,
    map_in_order,
)
from wakeline.scaling.workspace import materialize, materialize_with_counts
from wakeline.session import session_settings

Split = tuple[str, int]

_MIN_SPLITS = "spark.sql.files.minPartitionNum"
_SPLIT_KEYS = ["path", "block"]
_FLAG_COLUMNS = ("is_blank", "from_outside", "from_inside", "breaks")
_SUMMARY_SCHEMA = (
    "path string, block bigint, header string, breaks_first boolean, "
    "n_opened array<array<bigint>>, ends_inside array<array<boolean>>"
)
_SPLIT_STATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "block": pa.int64(),
        "inside": pa.bool_(),
        "breaks_later": pa.bool_(),
        "opened_before": pa.int64(),
        "n_records": pa.int64(),
        "header": pa.string(),
        "names": pa.list_(pa.string()),
        "fault": pa.string(),
    }
)
# The start state of a split, derived from the other splits.
_START_STATE_COLUMNS = ("inside", "last_number", "first_of_file", "breaks_later")
_NUMBERING_TYPES = {
    "number": pa.int64(),
    "is_whole": pa.bool_(),
    "is_unclosed": pa.bool_(),
}


class Records(NamedTuple):
    """The result of :func:`read_records`.

    Attributes:
        header: The column names from the header.
        rows: The ``values`` and ``number`` of each record.
        unclosed: The ``number``, ``path`` and ``line`` of each record quarantined in recovery mode.
        n_unclosed: The number of quarantined records.
    """

    header: list[str]
    rows: DataFrame
    unclosed: DataFrame
    n_unclosed: int


@dataclass(frozen=True)
class Dialect:
    """CSV format settings. ``parsing`` holds extra options for Spark's CSV parser."""

    sep: str = ","
    quote: str = '"'
    escape: str = '"'
    line_end: str = "\n"
    encoding: str | None = None
    parsing: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, options: Mapping[str, object]) -> Dialect:
        """Build a dialect from Spark CSV reader options."""
        opts = {name.lower(): str(value) for name, value in options.items()}
        sep = opts.pop("sep", opts.pop("delimiter", ","))
        quote = opts.pop("quote", '"')
        escape = opts.pop("escape", quote)
        line_end = opts.pop("linesep", "\n")
        if {len(sep), len(quote), len(escape)} != {1} or opts.get(
            "header", ""
        ).lower() == "false":
            raise ValueError(
                "CSV needs a header, and one character each for sep, quote and escape"
            )
        return cls(sep, quote, escape, line_end, opts.pop("encoding", None), opts)

    def ends_inside_quotes(self, line: Column) -> Column:
        """Check whether a record's first line ends inside a quoted value.

        Only a quote at the start of a field opens a quoted value.
        """
        sep, quote, quoted = self._patterns()
        closed_field = f"(?:{quoted}{quote}|(?!{quote}))[^{sep}]*+{sep}"
        return line.rlike(rf"(?s)\A(?:{closed_field})*+{quoted}\z")

    def is_well_formed(self, line: Column) -> Column:
        """Check that quotes only enclose whole fields. The last field may be unclosed."""
        sep, quote, quoted = self._patterns()
        valid_field = rf"(?:{quoted}{quote} *+\r?|[^{sep}{quote}]*+)"
        return line.rlike(
            rf"(?s)\A(?:{valid_field}{sep})*+(?:{valid_field}|{quoted})\z"
        )

    def _patterns(self) -> tuple[str, str, str]:
        """Return regexes for the separator, the quote, and a quoted value minus its end quote."""
        sep, quote, escape = (
            rf"\x{{{ord(c):x}}}" for c in (self.sep, self.quote, self.escape)
        )
        escaped = quote * 2 if escape == quote else f"{escape}.?"
        return sep, quote, f"{quote}(?:[^{quote}{escape}]++|{escaped})*+"

    def split_header(self, header: str, strict: bool = False) -> list[str]:
        """Parse a header into column names. If ``strict``, reject malformed quoting."""
        escape = None if self.escape == self.quote else self.escape
        fmtparams = {
            "delimiter": self.sep,
            "quotechar": self.quote,
            "escapechar": escape,
        }
        try:
            return next(csv.reader([header], strict=strict, **fmtparams))
        except csv.Error as error:
            raise ValueError(
                f"the header {header[:200]!r} cannot be read: {error}"
            ) from error

    def split(self, record: Column, n_columns: int) -> Column:
        """Parse a record into a struct of ``n_columns`` fields named ``c0``, ``c1`` and so on.

        Missing values are null.
        """
        options = {
            "sep": self.sep,
            "quote": self.quote,
            "escape": self.escape,
            **self.parsing,
        }
        schema = ", ".join(f"c{i} string" for i in range(n_columns))
        return F.from_csv(F.rtrim(record, F.lit("\r")), schema, options)


def read_records(
    spark: SparkSession, path: str, dialect: Dialect, recover: bool = False
) -> Records:
    """Read the header and data records of a CSV file or a folder of CSV files.

    Records are numbered from 0, with files ordered by name. Blank lines between records are
    skipped. With ``recover``, a record with an unclosed quote is quarantined but keeps its number,
    so fixing it later does not renumber the others.

    Raises:
        ValueError: The header is missing, headers differ between files, or a file ends inside a
            quoted value and recovery is disabled.
    """
    # Pin the split count so both passes use the same splits, even if the cluster scales up.
    n_splits = spark.conf.get(_MIN_SPLITS, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with session_settings(spark, {_MIN_SPLITS: n_splits}):
        lines = _scan_lines(spark, path, dialect, recover)
        header_text = F.when(F.col("block") == 0, F.col("line"))
        summaries = lines.withColumn("line", header_text).mapInArrow(
            _summarize, _SUMMARY_SCHEMA
        )
        splits = materialize(
            summaries.groupBy("path").applyInArrow(
                lambda group: _chain(group, dialect),
                from_arrow_schema(_SPLIT_STATE_SCHEMA),
            )
        )
        names = _get_common_header(splits, dialect, recover)
        lines_with_state = _with_split_start_state(lines, splits)
        numbered = map_in_order(
            lines_with_state,
            [*_SPLIT_KEYS, *_START_STATE_COLUMNS, *_FLAG_COLUMNS],
            _number_records,
            _NUMBERING_TYPES,
        )
        is_whole = F.col("is_whole")
        is_unclosed = F.col("is_unclosed")
        fragment = F.struct(
            "block", F.monotonically_increasing_id().alias("place"), "line"
        )
        parsed = numbered.select(
            "number",
            F.when(is_whole, dialect.split(F.col("line"), len(names))).alias("values"),
            F.when(~is_whole & ~is_unclosed, fragment).alias("fragment"),
            F.when(is_unclosed, F.struct("path", "line")).alias("unclosed"),
        )
        parsed, (n_fragments, n_unclosed) = materialize_with_counts(
            parsed, F.count("fragment"), F.count("unclosed")
        )
    records = parsed.where("fragment IS NULL AND unclosed IS NULL").select(
        "number", "values"
    )
    if n_fragments:
        joined = F.array_join(
            F.sort_array(F.collect_list("fragment"))["line"], dialect.line_end
        )
        multiline = parsed.where("fragment IS NOT NULL").groupBy("number")
        multiline = multiline.agg(dialect.split(joined, len(names)).alias("values"))
        records = records.unionByName(materialize(multiline))
    unclosed = parsed.where("unclosed IS NOT NULL").select("number", "unclosed.*")
    return Records(names, records, unclosed, n_unclosed)


def _scan_lines(
    spark: SparkSession, path: str, dialect: Dialect, recover: bool
) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both possible start states.

    In recovery mode, also add ``breaks``: whether the line is malformed when read as the
    continuation of a quoted value.
    """
    line = F.col("value")
    if dialect.encoding is not None:
        line = F.decode(line.cast("binary"), dialect.encoding)
    has_quote = line.contains(dialect.quote)
    continuation = F.concat(F.lit(dialect.quote), line)
    malformed = (has_quote & ~dialect.is_well_formed(continuation)).alias("breaks")
    return spark.read.text(path, lineSep=dialect.line_end).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        line.alias("line"),
        line.rlike(r"\A *\r?\z").alias("is_blank"),
        (has_quote & dialect.ends_inside_quotes(line)).alias("from_outside"),
        (~has_quote | dialect.ends_inside_quotes(continuation)).alias("from_inside"),
        *([malformed] if recover else []),
    )


class _UnclosedQuoteDetector(LookAhead):
    """Flags lines that open a quoted value that reaches a malformed line before it is closed.

    The flag is null where more lines are needed to determine the result.
    """

    inputs = _FLAG_COLUMNS
    outputs = {"is_doomed": pa.bool_()}

    def evaluate(
        self, table: pa.Table, keys: Sequence[str]
    ) -> tuple[list[pa.Array], int]:
        opens_quote, stays_open, malformed = (
            table[name].to_numpy() for name in _FLAG_COLUMNS[1:]
        )
        end_rows = np.flatnonzero(malformed | ~stays_open)
        start_rows = np.flatnonzero(opens_quote)
        next_end = np.searchsorted(end_rows, start_rows, side="right")
        unresolved = start_rows[next_end == len(end_rows)]
        is_unclosed, is_unknown = np.zeros((2, len(table)), dtype=bool)
        is_unclosed[start_rows] = np.append(malformed[end_rows], False)[next_end]
        is_unknown[unresolved] = True
        return [pa.array(is_unclosed, mask=is_unknown)], int(
            unresolved.min(initial=len(table))
        )


def _flag_unclosed_quotes(chunks: Tables) -> Tables:
    """Yield the lines of one split, adding ``is_doomed`` if they were scanned in recovery mode."""
    for first in chunks:
        lines = chain([first], chunks)
        yield from (
            _UnclosedQuoteDetector().stream(lines, [])
            if "breaks" in first.column_names
            else lines
        )


def _group_by_split(batches: Batches | Tables) -> Iterator[tuple[Split, Tables]]:
    def iter_chunks() -> Iterator[tuple[Split, pa.Table]]:
        for lines in map(pa.table, batches):
            starts = np.flatnonzero(
                np.diff(assign_group_ids(lines, _SPLIT_KEYS), prepend=-1)
            )
            for start, end in pairwise([*starts.tolist(), len(lines)]):
                split = lines["path"][start].as_py(), lines["block"][start].as_py()
                yield split, lines[start:end].drop_columns(_SPLIT_KEYS)

    for split, group in groupby(iter_chunks(), itemgetter(0)):
        yield split, map(itemgetter(1), group)


def _get_unclosed_quote_mask(lines: pa.Table, breaks_later: bool) -> np.ndarray:
    if "is_doomed" not in lines.column_names:
        return np.zeros(len(lines), dtype=bool)
    return lines["is_doomed"].fill_null(breaks_later).to_numpy()


def _track_quote_state(
    lines: pa.Table, starts_inside: bool, breaks_later: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the lines that start a record and the lines that end inside quotes."""
    outside = lines["from_outside"].to_numpy() & ~_get_unclosed_quote_mask(
        lines, breaks_later
    )
    inside = lines["from_inside"].to_numpy()
    flipped = np.cumsum(outside & ~inside) % 2 == 1
    last_reset = np.maximum.accumulate(
        np.where(outside == inside, 1 + np.arange(len(lines)), 0)
    )
    ends_inside = np.append(starts_inside, outside ^ flipped)[last_reset] ^ flipped
    is_continuation = np.append(starts_inside, ends_inside[:-1])
    return ~is_continuation & ~lines["is_blank"].to_numpy(), ends_inside


def _summarize(batches: Batches) -> Batches:
    for (path, block), chunks in _group_by_split(batches):
        summary = {"path": path, "block": block, **_summarize_split(chunks, block == 0)}
        nullable_types = {"header": pa.string(), "breaks_first": pa.bool_()}
        yield pa.record_batch(
            {n: pa.array([v], nullable_types.get(n)) for n, v in summary.items()}
        )


def _summarize_split(chunks: Tables, is_first: bool) -> dict[str, object]:
    """Summarize one split for every possible start state.

    ``n_opened`` and ``ends_inside`` are indexed by ``breaks_later`` and then by ``inside``.
    """
    header = breaks_first = None

    def inspect_and_drop_text() -> Tables:
        nonlocal header, breaks_first
        for lines in chunks:
            if is_first and header is None:
                header = _get_first_record(lines)
            if breaks_first is None and "breaks" in lines.column_names:
                malformed, stays_open = (
                    lines["breaks"].to_numpy(),
                    lines["from_inside"].to_numpy(),
                )
                breaks_first = next(map(bool, malformed[malformed | ~stays_open]), None)
            yield lines.drop_columns("line")

    n_opened, inside = [[0, 0], [0, 0]], [[False, True], [False, True]]
    for lines in _flag_unclosed_quotes(inspect_and_drop_text()):
        for breaks_later, start in product((False, True), repeat=2):
            is_start, ends_inside = _track_quote_state(
                lines, inside[breaks_later][start], breaks_later
            )
            n_opened[breaks_later][start] += int(is_start.sum())
            inside[breaks_later][start] = bool(ends_inside[-1])
    summary = {"header": header, "breaks_first": breaks_first}
    return summary | {"n_opened": n_opened, "ends_inside": inside}


def _get_first_record(lines: pa.Table) -> str | None:
    is_start, ends_inside = _track_quote_state(lines, starts_inside=False)
    first = is_start.argmax()
    last = first + ends_inside[first:].argmin()
    return (
        "\n".join(lines["line"][first : last + 1].to_pylist())
        if is_start.any()
        else None
    )


def _chain(summaries: pa.Table, dialect: Dialect) -> pa.Table:
    """Resolve the start state of each split in a file. The last row also holds file metadata."""
    splits = summaries.sort_by("block").to_pylist()
    lookahead = [True]
    for split in splits[:0:-1]:
        lookahead.append(
            lookahead[-1] if split["breaks_first"] is None else split["breaks_first"]
        )
    states, inside, n_opened = [], False, 0
    for split, breaks_later in zip(splits, reversed(lookahead)):
        state = {
            "inside": inside,
            "breaks_later": breaks_later,
            "opened_before": n_opened,
            "n_records": 0,
        }
        states.append({name: split[name] for name in _SPLIT_KEYS} | state)
        n_opened += split["n_opened"][breaks_later][inside]
        inside = split["ends_inside"][breaks_later][inside]

    last, header = states[-1], splits[0]["header"]
    last.update(n_records=max(n_opened - 1, 0), header=header)
    if inside:
        last["fault"] = (
            f"{last['path']} ends inside a quoted value; recovery would load the rest"
        )
    try:
        last["names"] = None if header is None else dialect.split_header(header)
    except ValueError as error:
        last["fault"] = str(error)
    return pa.Table.from_pylist(states, _SPLIT_STATE_SCHEMA)


def _get_common_header(splits: DataFrame, dialect: Dialect, strict: bool) -> list[str]:
    """Return the column names shared by all files, raising on a mismatch or a file error.

    Only one row is collected to the driver.
    """
    headers = F.when(F.col("names").isNotNull(), F.struct("names", "path", "header"))
    error, lowest, highest = splits.agg(
        F.min("fault"), F.min(headers), F.max(headers)
    ).first()
    if error or not lowest:
        raise ValueError(error or "the CSV input has no header")
    names = dialect.split_header(lowest.header, strict)
    if names != highest.names:
        raise ValueError(
            f"the header of {highest.path} differs from {names} in {lowest.path}"
        )
    return names


def _with_split_start_state(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Join each line to its split's ``_START_STATE_COLUMNS``.

    The lines of each split stay contiguous and in order.
    """
    offsets = with_offsets(splits, _SPLIT_KEYS, first_of_file=F.col("n_records"))
    offsets = offsets.withColumn(
        "last_number", F.col("first_of_file") + F.col("opened_before") - 2
    )
    start_states = Lookup.of(
        offsets.select(*_SPLIT_KEYS, *_START_STATE_COLUMNS), _SPLIT_KEYS
    )
    if start_states.is_small:
        return start_states.join(lines)
    # Split size is bounded, so there are no hot join keys.
    return (
        lines.withColumn("line_no", F.monotonically_increasing_id())
        .repartition(start_states.n_rows, *_SPLIT_KEYS)
        .join(start_states.table.hint("shuffle_hash"), _SPLIT_KEYS, "left")
        .sortWithinPartitions(*_SPLIT_KEYS, "line_no")
    )


def _number_records(tables: Tables) -> Tables:
    for _, chunks in _group_by_split(tables):
        first = next(chunks)
        inside, last_number, file_offset, breaks_later = (
            first[n][0].as_py() for n in _START_STATE_COLUMNS
        )
        for lines in _flag_unclosed_quotes(chain([first], chunks)):
            is_start, ends_inside = _track_quote_state(lines, inside, breaks_later)
            numbers = last_number + np.cumsum(is_start)
            is_unclosed = is_start & _get_unclosed_quote_mask(lines, breaks_later)
            in_record = (is_start | np.append(inside, ends_inside[:-1])) & (
                numbers >= file_offset
            )
            inside, last_number = ends_inside[-1], numbers[-1]
            columns = [
                lines[ROW_INDEX_COLUMN],
                numbers,
                is_start & ~ends_inside & ~is_unclosed,
                is_unclosed,
            ]
            yield pa.table(columns, [ROW_INDEX_COLUMN, *_NUMBERING_TYPES]).filter(
                in_record
            )
