"""Tests for the cleaning pipeline entry point, using synthetic rows."""

import csv
from pathlib import Path

import pandas as pd
import pytest

from tests.support import reports, values
from wakeline import CleaningSettings, Roles
from wakeline.__main__ import main
from wakeline.operators.cleaning import verdicts

DEFAULT_ROLES = Roles(id="id")
UNPROJECTED_SETTINGS = CleaningSettings(min_rows=2, project=False)
# A constant-speed track with a duplicate, a duplicate pair whose first row has no position, and a
# position outlier; then a short track and reports with a null vessel ID or timestamp.
DIRTY_ROWS = [(1, t, float(t), 0.0) for t in (0, 10, 20)] + [
    (1, 20, 21.0, 0.0),
    (1, 30, None, 0.0),
]
DIRTY_ROWS += [
    (1, 30, 30.0, 0.0),
    (1, 40, 9000.0, 0.0),
    (1, 50, 50.0, 0.0),
    (1, 60, 60.0, 0.0),
]
DIRTY_ROWS += [
    (2, 5, 0.0, 0.0),
    (None, 0, 0.0, 0.0),
    (1, None, 0.0, 0.0),
    (1, 5000, 0.0, 0.0),
]


def read_output_rows(folder):
    files = sorted(Path(folder, "tracks").glob("*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_assigns_first_matching_rejection_reason(spark, either_path):
    results = values(
        verdicts(reports(spark, DIRTY_ROWS), UNPROJECTED_SETTINGS),
        "reason",
        "duplicate_of",
        by="row_id",
    )
    assert {row_id: result for row_id, result in enumerate(results) if result[0]} == {
        3: ("duplicate", 2),
        4: ("no_position", None),
        5: ("duplicate", 4),
        6: ("too_fast", None),
        7: ("too_fast", None),
        9: ("short_track", None),
        10: ("no_id_or_time", None),
        11: ("no_id_or_time", None),
    }


@pytest.mark.parametrize(
    "options",
    [{"metric": "rhumb"}, {"max_rows": 0}, {"metric": "haversine", "project": False}],
)
def test_rejects_invalid_settings(options):
    with pytest.raises(ValueError):
        CleaningSettings(**options)


def test_cli_cleans_csv_and_preserves_input_columns(spark, tmp_path, capsys):
    # Synthetic input with a duplicate, a missing position and a missing speed.
    lines = [
        "MMSI,When,X,Y,speed",
        "7,2024-03-01T00:01:00Z,10.001,5,NA",
        "7,01 Mar 2024 00:00:00,10,5,3",
    ]
    lines += ["7,03/01/2024 00:01,11,5,9", "7,2024-03-01 00:02:00,NA,5,9"]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    options = "--id MMSI --t When --lon X --lat Y --min-rows 1 --counts".split()
    main([f"{tmp_path}/in.csv", f"{tmp_path}/out", *options])

    *count_lines, folder = capsys.readouterr().out.splitlines()
    assert any("no_position" in line for line in count_lines)
    actual = [
        (row[""], row["dt"], row["input_speed"]) for row in read_output_rows(folder)
    ]
    assert actual == [("1", "", "3"), ("0", "60.0", "")]


def write_sample_csv(folder, timestamps, sep=","):
    lines = [
        ("shipid", "t", "lon", "lat", "note"),
        *(("7", t, "0", "0", "ok") for t in timestamps),
    ]
    folder.mkdir(exist_ok=True)
    (folder / "in.csv").write_text("\n".join(map(sep.join, lines)))
    return str(folder)


@pytest.mark.parametrize("kind", ["csv", "drops"])
def test_cli_applies_custom_time_format_and_abs_epoch(spark, tmp_path, capsys, kind):
    timestamps = [
        "1/3/2024 0:00",
        "31/12/1969 23:59",
        "-5",
        "31/2/2024 0:00",
        "2024-03-01 00:00:01",
    ]
    source = write_sample_csv(
        tmp_path / "in", timestamps, ";" if kind == "csv" else ","
    )
    options = [
        "--format",
        kind,
        "--csv-option",
        "sep=;",
        "--min-rows",
        "0",
        "--abs-epoch",
    ]
    main([source, f"{tmp_path}/out", "--time-format", "d/M/yyyy H:mm", *options])
    rows = read_output_rows(capsys.readouterr().out.strip())
    assert [(float(row["t"]), row["note"]) for row in rows] == [
        (-5, "ok"),
        (60, "ok"),
        (1_709_251_200, "ok"),
    ]
