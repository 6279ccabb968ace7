"""Tests for column expressions against known values."""

import csv
import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import cleaned, frame, values
from wakeline.functions import geo, text, times
from wakeline.operators.legs import project_legs_to_utm
from wakeline.operators.normalize import position_columns

NAN, INF = float("nan"), float("inf")
POSITION_PAIR_SCHEMA = "lon1 double, lat1 double, lon2 double, lat2 double"


def evaluate(spark, expression, inputs, schema):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [row[0] for row in frame(spark, rows, schema).select(expression).collect()]


def test_mercator_projection_wraps_longitude_and_rejects_invalid_coordinates(spark):
    cases = {
        (10, 45): [1113194.908, 5621521.486],
        (-70, -33): [-7792364.356, -3895303.963],
        (290, -33): [-7792364.356, -3895303.963],
        (180, 0): [20037508.343, 0],
        (-180, 0): [-20037508.343, 0],
    }
    cases |= dict.fromkeys(
        [(0, 90), (181, 91), (NAN, 0), (0, NAN), (INF, 0), (None, 0)], [None, None]
    )
    position = position_columns()
    actual = evaluate(
        spark, F.array(position["x"], position["y"]), cases, "lon double, lat double"
    )
    assert actual == [pytest.approx(expected, abs=1e-3) for expected in cases.values()]


def test_great_circle_distance_uses_shortest_arc(spark):
    cases = {
        (179.5, 0, -179.5, 0): 111195.08,
        (180, 10, -180, 10): 0,
        (20, 60, 380, 60): 0,
        (0, 8, 180, -8): np.pi * geo.EARTH_RADIUS,
        (None, 0, 0, 0): None,
    }
    actual = evaluate(
        spark,
        geo.great_circle_m("lon1", "lat1", "lon2", "lat2"),
        cases,
        POSITION_PAIR_SCHEMA,
    )
    assert actual == pytest.approx(list(cases.values()), abs=1e-3)


def test_initial_bearing_is_clockwise_from_north(spark):
    cases = {
        (0, 0, 0, 1): 0,
        (0, 0, 1, 0): 90,
        (0, 0, 0, -1): 180,
        (0, 0, -1, 0): 270,
        (179.5, 0, -179.5, 0): 90,
        (0, 0, -1e-20, 1): 0,
        (180, 5, -180, 5): None,
    }
    actual = evaluate(
        spark,
        geo.initial_bearing("lon1", "lat1", "lon2", "lat2"),
        cases,
        POSITION_PAIR_SCHEMA,
    )
    assert actual == pytest.approx(list(cases.values()))


def transverse_mercator(lon_offset, lat):
    """Return easting and northing in metres, without using a series expansion.

    Integrates the meridian arc length up to a complex latitude.
    """
    e = np.sqrt(0.0066943799901413165)

    def isometric_latitude(phi):
        return np.arctanh(np.sin(phi)) - e * np.arctanh(e * np.sin(phi))

    target = isometric_latitude(np.radians(lat)) + 1j * np.radians(lon_offset)
    phi = np.arcsin(np.tanh(target))
    for _ in range(10):
        phi -= (
            (isometric_latitude(phi) - target)
            * np.cos(phi)
            * (1 - (e * np.sin(phi)) ** 2)
            / (1 - e**2)
        )
    nodes, weights = np.polynomial.legendre.leggauss(30)
    meridian_radius = (
        6378137 * (1 - e**2) / (1 - (e * np.sin(phi * (nodes + 1) / 2)) ** 2) ** 1.5
    )
    arc = 0.9996 * phi / 2 * (weights @ meridian_radius)
    return 500000 + arc.imag, arc.real


def test_leg_is_projected_in_utm_zone_of_first_point(spark, either_path):
    rows = [
        (1, 0, 15, 0),
        (1, 1, 19, -1),
        (1, 2, 45, 10),
        (1, 3, 45.1, 10),
        (1, 4, 12, 80),
    ]
    rows += [(1, 9000, 180, -28), (1, 9001, -179, 1), (2, 0, -180, 64)]
    projected = project_legs_to_utm(cleaned(spark, rows))
    actual = values(
        projected, "utm_zone", "hemisphere", "easting", "northing", by="row_id"
    )

    def expected_row(zone, hemisphere, lon_offset, lat):
        easting, northing = transverse_mercator(lon_offset, lat)
        northing += 1e7 * (hemisphere == "S")
        return (
            zone,
            hemisphere,
            pytest.approx(easting, abs=1e-5),
            pytest.approx(northing, abs=1e-5),
        )

    assert actual == [
        (33, "N", 500000, 0),
        expected_row(33, "N", 4, -1),
        expected_row(33, "N", 30, 10),
        (33, "N", None, None),
        expected_row(33, "N", -3, 80),
        expected_row(60, "S", 3, -28),
        expected_row(60, "S", 4, 1),
        expected_row(1, "N", -3, 64),
    ]


def test_parse_timestamp_accepts_only_supported_formats(spark):
    cases = {
        "2024-01-01": 1704067200,
        " 2024-01-01 00:00:01 ": 1704067201,
        "2024-01-01T02:00:00+02:00": 1704067200,
        "2023-12-31T20:30:00.25-03:30": 1704067200.25,
        "1969-12-31T23:59:59.999999Z": -0.000001,
        "01/02/2024 00:00": 1704153600,
        "13/02/2024 00:00:07": 1707782407,
        "29 fEb 2024 00:00:00": 1709164800,
    }
    # Synthetic invalid timestamps, all expected to parse as null.
    invalid_timestamps = [
        None,
        "",
        "junk",
        "1704067200",
        "2024",
        "2024-1-1",
        "2023-02-29",
        "2024-01-01T24:00:00",
    ]
    invalid_timestamps += [
        "2024-01-01 00:00:60",
        "2024-01-01 00:00",
        "2024-01-01Z",
        "2024-01-01\n",
        "0000-01-01",
    ]
    invalid_timestamps += [
        "2024-01-01T00:00:00.1234567",
        "13/13/2024 00:00",
        "01/02/2024",
        "31 Apr 2024 00:00:00",
    ]
    cases |= dict.fromkeys(invalid_timestamps)
    actual = evaluate(
        spark, F.unix_micros(times.parse_timestamp("v")) / 1e6, cases, "v string"
    )
    assert dict(zip(cases, actual)) == cases


@pytest.mark.parametrize(
    ("kind", "value", "seconds"),
    [
        ("bigint", -5, -5),
        ("double", 1.5, 1.5),
        ("double", NAN, None),
        (
            "timestamp",
            datetime.datetime(1970, 1, 2, 0, 0, 0, 500000, datetime.UTC),
            86400.5,
        ),
        ("timestamp_ntz", datetime.datetime(1970, 1, 2, 0, 0, 1), 86401),
        ("date", datetime.date(1970, 1, 2), 86400),
    ],
)
def test_epoch_seconds_supports_numeric_and_temporal_types(spark, kind, value, seconds):
    df = frame(spark, [(value,)], f"v {kind}")
    assert (
        df.select(times.epoch_seconds(F.col("v"), df.schema["v"].dataType)).first()[0]
        == seconds
    )


def test_split_csv_line_matches_csv_module(spark):
    lines = [
        "a,b",
        ",",
        " a ,, b",
        '"a,b",c',
        '"say ""hi""", x',
        '"",""""',
        'a"b,c"d',
        '" a ",\\',
    ]
    lines += ['1,"cut, short', '"' + 'long"",' * 5000 + '",end']
    actual = evaluate(
        spark,
        F.transform(text.split_csv_line("v"), text.field_value),
        lines,
        "v string",
    )
    assert actual == [
        [field.strip(" ") for field in next(csv.reader([line]))] for line in lines
    ]


def test_parse_decimal_accepts_only_finite_decimal_notation(spark):
    cases = {"1": 1, "-.5": -0.5, "+2.": 2, "3.6e1": 36}
    cases |= dict.fromkeys(["", "NaN", "Infinity", "1e999", "0x1p3", "1d", "1,5", "e5"])
    assert evaluate(spark, text.parse_decimal(F.col("v")), cases, "v string") == list(
        cases.values()
    )


def test_wkt_uses_fixed_notation_with_five_decimals(spark):
    geometries = [
        [{"lon": -0.000001, "lat": 1e-5}],
        [{"lon": -180.0, "lat": 36.0}, {"lon": -0.0, "lat": 2.123456}],
    ]
    actual = evaluate(
        spark,
        text.points_to_wkt(F.col("v")),
        geometries,
        "v array<struct<lon: double, lat: double>>",
    )
    assert actual == [
        "POINT (0.00000 0.00001)",
        "LINESTRING (-180.00000 36.00000, 0.00000 2.12346)",
    ]
