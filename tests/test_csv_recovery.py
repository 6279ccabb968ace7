"""Test CSV recovery from unclosed quotes. The malformed files are synthetic."""

import csv
import io
import random
import re
from itertools import accumulate

import pytest

from tests.support import values
from wakeline.scaling.skew import MAX_GROUP_ROWS
from wakeline.session import session_settings
from wakeline.sources.csv_records import Dialect, read_records

QUOTED_PREFIX_PATTERN = r'"(?:[^"]|"")*+'
UNCLOSED_QUOTE_PATTERN = re.compile(
    rf'(?:(?:{QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*,)*{QUOTED_PREFIX_PATTERN}'
)
FIELD_PATTERN = rf'(?:{QUOTED_PREFIX_PATTERN}"|[^,"\n]*)'
VALID_RECORD_PATTERN = re.compile(rf"(?:{FIELD_PATTERN},)*{FIELD_PATTERN}")


def reference_parse_records(lines):
    """Yield each record's fields, or its first line if no later line validly closes its quote."""
    start = 0
    while start < len(lines):
        end = start + 1
        if UNCLOSED_QUOTE_PATTERN.fullmatch(lines[start]):
            continuations = enumerate(
                accumulate(lines[start + 1 :], "{}\n{}".format), start + 2
            )
            end = next(
                (
                    end
                    for end, text in continuations
                    if VALID_RECORD_PATTERN.fullmatch(f'"{text}')
                ),
                None,
            )
        if end is None:
            yield lines[start]
        elif lines[start]:
            yield next(csv.reader(io.StringIO("\n".join(lines[start:end]))))
        start = end or start + 1


def read_recovered_records(spark, path):
    result = read_records(spark, str(path), Dialect(), recover=True)
    records = {n: list(fields) for n, fields in result.rows.collect()}
    records |= dict(values(result.unclosed, "number", "line"))
    assert result.n_unclosed == sum(
        isinstance(record, str) for record in records.values()
    )
    return [records[record_no] for record_no in range(len(records))]


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows", "broadcast_rows"),
    [("100000", "3", 1000), ("47", "1000", 1000), ("47", "3", 0)],
    ids=["whole files", "tiny splits", "too many splits to broadcast"],
)
def test_recovery_matches_sequential_parser_for_any_split_size(
    spark, tmp_path, monkeypatch, split_bytes, batch_rows, broadcast_rows
):
    monkeypatch.setattr("wakeline.scaling.skew.MAX_BROADCAST_ROWS", broadcast_rows)
    rng, expected = random.Random(8), []
    notes = ["plain"] * 8 + ['"a, b"', '"two\nlines"', '"x\n\n9,""y"""', '""', '",z"']
    notes += ['"cut', '"cut ""', '"cut, too']
    for name, n_records in (("a.csv", 70), ("b.csv", 0), ("c.csv", 40)):
        records = [f"{n},{rng.choice(notes)}" for n in range(n_records)]
        # The last quote in each file is followed by several splits with no quotes.
        lines = "\n".join([*records, '7,"far', *["8,plain"] * 15]).split("\n")
        (tmp_path / name).write_text("\n".join(["n,note", *lines]))
        expected += reference_parse_records(lines)
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        MAX_GROUP_ROWS: str(max(broadcast_rows, 8)),
    }
    with session_settings(spark, conf):
        actual = read_recovered_records(spark, tmp_path)
    assert actual == [
        r if isinstance(r, str) else [v or None for v in r] for r in expected
    ]
    assert len(actual) == 110 + 3 * 16


def test_rejects_header_with_unclosed_quote(spark, tmp_path):
    (tmp_path / "in.csv").write_text('n,"note\n1,"a"\n')
    with pytest.raises(ValueError, match="header"):
        read_recovered_records(spark, tmp_path)
