"""Test free-form timestamp parsing (no explicit format). All feeds are synthetic."""

import datetime
import random
from itertools import product

import pytest
from dateutil import parser
from pyspark.sql import functions as F

from tests.support import values
from tests.test_time_reading import NEW_YEAR_EPOCH, make_text_df
from wakeline.functions.free_times import parse_free_form
from wakeline.functions.times import TimeParsingConfig, parse_timestamp
from wakeline.operators.time_audit import audit_times
from wakeline.sources.tables import read_table

DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y/%-m/%-d",
    "%Y.%m.%d",
    "%Y%m%d",
    "%Y-%b-%d",
    "%d-%b-%Y",
    "%d%b%Y",
]
DATE_FORMATS += [
    "%-m/%-d/%Y",
    "%d/%m/%Y",
    "%d.%m.%Y",
    "%m-%d-%Y",
    "%a, %d %b %Y",
    "%A, %B %-d, %Y",
]
TIME_OF_DAY_FORMATS = [
    " %-H:%M",
    "T%H:%M:%S",
    " %H:%M:%S.%f",
    " %H:%M:%S,%f",
    " %-I:%M %p",
    " at %-I%p",
]
TIMEZONE_SUFFIXES = ["", " UTC", " GMT", " +0100", "-03:30", "+11"]
DAY_SECONDS = 86_400


def seconds(spark, texts, **options):
    epoch_seconds = (F.unix_micros(parse_free_form("text", **options)) / 1e6).alias("t")
    return values(make_text_df(spark, texts).select("n", epoch_seconds), "t", by="n")


def test_matches_dateutil_for_all_date_time_and_timezone_combinations(spark):
    rng = random.Random(3)
    start = datetime.datetime(1960, 1, 1)
    formats = [
        *DATE_FORMATS,
        *map("".join, product(DATE_FORMATS, TIME_OF_DAY_FORMATS, TIMEZONE_SUFFIXES)),
    ]
    formats += ["%Y%m%dT%H%M%SZ", "%Y%m%d%H%M%S", "%Y%m%d%H%M", "%a %b %e %H:%M:%S %Y"]
    texts = [
        (start + datetime.timedelta(days=rng.uniform(0, 30_000))).strftime(fmt)
        for fmt in formats * 5
    ]
    timestamps = map(parser.parse, texts)
    expected = [
        ts.replace(tzinfo=ts.tzinfo or datetime.UTC).timestamp() for ts in timestamps
    ]
    assert seconds(spark, texts) == pytest.approx(expected, rel=0, abs=5e-7)


def test_parses_uncommon_formats(spark):
    seconds_since_new_year = {
        " 1st of JANUARY 2024 ": 0,
        "Mon. Jan. 1, 2024, 12 a.m.": 0,
        "Jan 1 2024 12:30 p.m.": 45_000,
        "Mon Jan  1 00:00:07 UTC 2024": 7,
        "Mon Jan 01 2024 01:00:00 GMT+0100": 0,
        "2024-01-01 05:30 UTC+5:30": 0,
        "2024-01-01_0001": 60,
        "2024-01-01T00:00:00.500000999Z": 0.5,
        "Sept 1 2024": 244 * DAY_SECONDS,
    }
    assert seconds(spark, seconds_since_new_year) == [
        NEW_YEAR_EPOCH + t for t in seconds_since_new_year.values()
    ]


def test_incomplete_or_invalid_timestamps_parse_to_null(spark):
    incomplete = [
        None,
        "",
        "junk",
        "12:30",
        "March 2024",
        "1/2/24",
        "2024-01-01 7",
        "2024-1/1",
    ]
    invalid_dates = [
        "2023-02-29",
        "13/13/2024",
        "0/1/2024",
        "0000-01-01",
        "20241301",
        "32 Jan 2024",
    ]
    invalid_times = [
        "24:00",
        "0:60",
        "23:59:60",
        "13:00 pm",
        "930",
        "09:3000",
        "0:00 CST",
        "0:00+19",
    ]
    texts = [
        *incomplete,
        *invalid_dates,
        *(f"2024-01-01 {time_text}" for time_text in invalid_times),
    ]
    texts += [
        "1 Janx 2024",
        "2024-01-01\n",
        "1/1/20240000",
        "2024-01-01" + " " * 100_000 + "x",
    ]
    assert seconds(spark, texts) == [None] * len(texts)


@pytest.mark.parametrize(("day_first", "days"), [(False, 1), (True, 31)])
def test_day_first_only_affects_ambiguous_dates(spark, day_first, days):
    texts = ["1.2.2024", "13.1.2024", "1.13.2024", "2024.1.2"]
    expected = [NEW_YEAR_EPOCH + DAY_SECONDS * n for n in (days, 12, 12, 1)]
    assert seconds(spark, texts, day_first=day_first) == expected


def test_matches_default_parser_on_supported_formats(spark, data_root):
    feed_df = read_table(spark, str(data_root / "sf0.01"), "hashed_reports")
    default_ts = parse_timestamp("time_text")
    free_form_ts = parse_free_form("time_text")
    n_parsed, n_matching = feed_df.agg(
        F.count(default_ts), F.count_if(default_ts == free_form_ts)
    ).first()
    assert n_parsed == n_matching > 0


def test_audit_counts_dates_with_ambiguous_day_month_order(spark):
    config = TimeParsingConfig.of(further=["free", "free_day_first"])
    audit_df = audit_times(
        make_text_df(spark, ["1.2.2024", "2.2.2024", "13.2.2024"]), "text", config
    )
    assert values(audit_df, "time_form", "n_values", "n_ambiguous") == [("free", 3, 1)]
