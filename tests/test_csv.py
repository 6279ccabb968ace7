"""Test CSV ingestion and export. All data is synthetic, including the malformed records."""

import csv
import datetime
import random

import pytest

from tests.support import frame, values
from wakeline.session import session_settings
from wakeline.sources import csv_table
from wakeline.sources.csv_table import read_reports_csv

ARCHIVE_SCHEMA = "file_name string, line_no bigint, raw_line string"
FILES = {
    "a.csv": [
        "shipid,t,lon,lat",
        "7,10,1.5,2",
        "",
        "7,11,NA",
        " ,12,0,0",
        "shipid,t,lon,lat",
        '"7",13,1e1,x',
    ],
    "b +%20.csv": [
        'LAT,"NOTE, FREE",TIMESTAMP,LON,VESSEL_HASH',
        '3,"a, ""b""",1970-01-02 00:00:00,4,Ab',
    ],
    "c.csv": ["shipid,clock,lon,lat", "7,10,1,2"],
    "d.csv": ["shipid,t,lon,lat"],
    "e.csv": ["t,shipid,lon,lat", "2024-02-30 00:00:00,8,0,0", "-5,8,0,0"],
}
EXPECTED_LOADED_ROWS = [
    (0, "a.csv", 1, "7", 10, 1.5, 2.0),
    (4, "a.csv", 6, "7", 13, 10.0, None),
    (5, "b +%20.csv", 1, "Ab", 86400, 4.0, 3.0),
    (7, "e.csv", 2, "8", -5, 0.0, 0.0),
]
EXPECTED_REJECTED_ROWS = [
    ("a.csv", 3, "field_count"),
    ("a.csv", 4, "no_id"),
    ("a.csv", 5, "bad_time"),
    ("c.csv", 1, "unknown_layout"),
    ("e.csv", 1, "bad_time"),
]


def archive(spark, files):
    return frame(
        spark,
        [(name, *line) for name, lines in files.items() for line in enumerate(lines)],
        ARCHIVE_SCHEMA,
    )


def test_infers_schema_and_assigns_row_ids_across_files_and_splits(spark, tmp_path):
    (tmp_path / "2.csv").write_text(
        "t,lon,note\n" + "".join(f"{t}, 1e1,NA\n" for t in range(30))
    )
    (tmp_path / "1.csv").write_text('t,lon,note\nN/A,7,"a, ""b"""\n')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        df = read_reports_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "bigint", "double", "string"]
    expected = [(0, None, 7, 'a, "b"'), *((t + 1, t, 10, None) for t in range(30))]
    assert values(df, "row_id", "t", "lon", "note") == expected


@pytest.mark.parametrize(
    ("split_bytes", "line_end"), [("100000", "\n"), ("61", "\r\n")]
)
def test_quoted_values_span_lines_batches_and_splits(
    spark, tmp_path, split_bytes, line_end
):
    rng = random.Random(3)
    fragments = [
        "\n",
        "\n",
        "\r\n",
        '"',
        '",',
        ',"',
        "7,looks like a record",
        " ",
        "\\",
        "港",
        "#",
    ]
    rows = [
        (
            n,
            *(
                f"{''.join(rng.choices(fragments, k=rng.randrange(5)))}x"
                for _ in range(2)
            ),
        )
        for n in range(40)
    ]
    rows.append((40, "many\n" * 60, 'ends in a break"\n'))
    for name, file_rows in (("a.csv", rows[:15]), ("b.csv", []), ("c.csv", rows[15:])):
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [["", "a\nb", "c"], [], *file_rows]
            )
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with session_settings(spark, conf):
        df = read_reports_csv(spark, str(tmp_path))
    assert df.columns == ["row_id", "source_index", "a\nb", "c"]
    assert values(df, *df.columns) == [(row[0], *row) for row in rows]


def test_codes_and_large_integers_preserve_all_digits(spark, tmp_path):
    large_int = 2**64
    lines = [
        "id,serial,note",
        f'007,{large_int},5" nails',
        f" 7,{large_int + 1}",
        "NA,1,na",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    df = read_reports_csv(spark, f"{tmp_path}/in.csv", codes=["ID"])
    assert values(df, "id", "serial", "note", by="row_id") == [
        ("007", str(large_int), '5" nails'),
        ("7", str(large_int + 1), None),
        (None, "1", "na"),
    ]


def test_accepts_custom_dialect_and_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes("a;b\n'Ål;\\'x\n';1\n-;junk\n".encode("latin-1"))
    options = {
        "sep": ";",
        "quote": "'",
        "escape": "\\",
        "encoding": "ISO-8859-1",
        "nullValue": "-",
    }
    df = read_reports_csv(
        spark, f"{tmp_path}/in.csv", schema="b tinyint", options=options
    )
    assert dict(df.dtypes)["b"] == "tinyint"
    assert values(df, "a", "b", by="row_id") == [("Ål;'x\n", 1), (None, None)]


@pytest.mark.parametrize(
    ("second", "message"), [("b,a\n", "differs"), ('a,b\n1,"2\n', "inside")]
)
def test_rejects_mismatched_headers_and_unclosed_quotes(
    spark, tmp_path, second, message
):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(second)
    with pytest.raises(ValueError, match=message):
        read_reports_csv(spark, str(tmp_path))


def test_restores_single_file_from_ranges_written_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        csv_table, "new_folder", lambda *_: str(tmp_path / "parts"), raising=False
    )
    records = [(3 * n, f'{n},"é\n{n}"' if n % 7 else "") for n in range(25_000)]
    shuffled = random.Random(0).sample(records, len(records))
    archive_df = frame(spark, shuffled, "record_no bigint, raw_record string")
    csv_table.restore_file(archive_df, ",note", str(tmp_path / "in"))

    (restored_file,) = (tmp_path / "in").glob("[!._]*")
    lines = [",note", *(record for _, record in records), ""]
    assert restored_file.read_bytes() == "\n".join(lines).encode()
    n_writers = len(list(tmp_path.glob("parts/part-*")))
    assert n_writers == min(3, spark.sparkContext.defaultParallelism)


def test_restore_writes_header_for_empty_archive_and_does_not_overwrite(
    spark, tmp_path
):
    archive_df = frame(spark, [], "record_no bigint, raw_record string")
    csv_table.restore_file(archive_df, "a,b", str(tmp_path / "in"))
    with pytest.raises(FileExistsError):
        csv_table.restore_file(archive_df, "c,d", str(tmp_path / "in"))
    assert [file.read_text() for file in (tmp_path / "in").glob("[!._]*")] == ["a,b\n"]
