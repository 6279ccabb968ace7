"""Tests for per-value timestamp parsing and format precedence. All input data is synthetic."""

import datetime
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import frame, values
from tests.test_run import write_sample_csv, read_output_rows
from wakeline import CleaningSettings
from wakeline.__main__ import main
from wakeline.functions.times import TimeParsingConfig, parse_with_pattern
from wakeline.operators.time_audit import audit_times, explain_times
from wakeline.plans.files import TIME_FORMATS

KEEP_ALL_SETTINGS = CleaningSettings(min_rows=0, project=False)
NEW_YEAR_EPOCH = 1_704_067_200
LOWEST, HIGHEST = -(2**63), 2**63 - 1
# The same patterns as TIME_FORMATS, expressed as (regex, strptime format) pairs.
REFERENCE_FORMATS = [
    (r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:[0-5]\d", "%d/%m/%Y %H:%M:%S"),
    (r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:[0-5]\d", "%m/%d/%Y %H:%M:%S"),
    (r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", "%d/%m/%Y %H:%M"),
    (r"\d{4}/\d\d/\d\d \d\d:\d\d:[0-5]\d", "%Y/%m/%d %H:%M:%S"),
]


def make_text_df(spark, time_strings):
    return frame(spark, list(enumerate(time_strings)), "n int, text string")


def test_cli_tries_time_formats_in_order(spark, tmp_path, capsys):
    source = write_sample_csv(
        tmp_path / "in", ["20240101000001", "2.5", "9", "01/02/2024 00:00"]
    )
    formats = ["yyyyMMddHHmmss", "epoch", "decimal_epoch", "d/M/yyyy H:mm"]
    main([source, f"{tmp_path}/out", "--min-rows", "0", "--time-formats", *formats])
    rows = read_output_rows(capsys.readouterr().out.strip())
    assert [float(row["t"]) for row in rows] == [
        2.5,
        9,
        NEW_YEAR_EPOCH + 1,
        NEW_YEAR_EPOCH + 31 * 86_400,
    ]


def test_single_format_and_format_list_are_mutually_exclusive():
    with pytest.raises(ValueError, match="not both"):
        TimeParsingConfig.of("d/M/yyyy", ["M/d/yyyy"])


@pytest.mark.parametrize(
    ("pattern", "good", "bad"),
    [
        ("d/M/yyyy H:mm", "01/1/2024 0:00", "001/1/2024 0:00"),
        ("d/M/yyyy H:mm", " 1/1/2024 00:00 ", "1/1/+12024 0:00"),
        ("yyyy-MM-dd'T'HH:mm[:ss]XXX", "2024-01-01T01:00+01:00", "2024-01-01T01:00"),
        ("d MMMM yyyy, h 'o''clock' a", "1 JANUARY 2024, 12 o'clock AM", "1 Jan 2024"),
        ("dd.MM.yy HH:mm:ss.SSS", "01.01.24 00:00:00.0", "01x01x24 00:00:00.0"),
    ],
)
def test_pattern_parses_only_matching_strings(spark, pattern, good, bad):
    seconds = F.unix_seconds(parse_with_pattern(F.col("text"), pattern)).alias("t")
    assert values(
        make_text_df(spark, [good, bad]).select("n", seconds), "t", by="n"
    ) == [NEW_YEAR_EPOCH, None]


def reference_parse_times(text):
    if re.fullmatch(r"[+-]?\d+", text) and LOWEST <= int(text) <= HIGHEST:
        yield "epoch", int(text)
    for time_format, (regex, strptime_format) in zip(TIME_FORMATS, REFERENCE_FORMATS):
        try:
            parsed = datetime.datetime.strptime(text, strptime_format).replace(
                tzinfo=datetime.UTC
            )
        except ValueError:
            continue
        if re.fullmatch(regex, text):
            yield time_format, parsed.timestamp()


def test_first_matching_format_agrees_with_stdlib_reference(spark):
    rng = random.Random(5)
    parts = [
        "0",
        "1",
        "02",
        "2",
        "12",
        "13",
        "23",
        "24",
        "29",
        "30",
        "31",
        "59",
        "60",
        "002",
    ]
    templates = [
        "{}/{}/{y} {}:{}:{}",
        "{}/{}/{y} {}:{}",
        "{y}/{}/{} {}:{}:{}",
        "-{y}{y}{y}{}{}{}",
    ]
    time_strings = [
        rng.choice(templates).format(*rng.choices(parts, k=5), y=year)
        for year in ("1969", "2023", "2024", "0000", "24") * 600
    ]
    expected = []
    for text in time_strings:
        matches = list(reference_parse_times(text)) or [("unreadable", None)]
        expected.append((*matches[0], len({t for _, t in matches}) > 1))
    config = TimeParsingConfig(("epoch", *TIME_FORMATS))
    parsed_df = explain_times(make_text_df(spark, time_strings), "text", config, ["n"])
    assert values(parsed_df, "time_form", "t", "is_ambiguous", by="n") == expected
    assert len({time_format for time_format, *_ in expected}) == 6


def test_audit_counts_ambiguous_missing_and_unparseable_times(spark):
    time_strings = [
        "01/02/2024 00:00",
        "01/01/2024 00:00",
        "1969-12-31T23:59:59.5Z",
        " ",
        None,
        "NA",
    ]
    audit_df = audit_times(
        make_text_df(spark, time_strings),
        "text",
        TimeParsingConfig.of(further=TIME_FORMATS),
    )
    assert values(audit_df, *audit_df.columns, by="time_form") == [
        ("d/M/yyyy H:mm", 2, 1, NEW_YEAR_EPOCH, NEW_YEAR_EPOCH + 31 * 86_400),
        ("default", 1, 0, -1, -1),
        ("missing", 2, 0, None, None),
        ("unreadable", 1, 0, None, None),
    ]
    assert audit_times(make_text_df(spark, []), "text", TimeParsingConfig()).isEmpty()
