"""Synthetic tables that cover every rule's boundary conditions in a few hundred rows."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
# Initial (lon, lat, epoch seconds) per vessel: at coordinate boundaries, before and after 1970.
TRACK_STARTS = {
    0: (0.0, 0.0, -4000),
    -5: (0.001, 0.0, -4000),
    7: (179.99, -10.0, 1_709_160_000),
    8: (180.0, -10.0, 1_709_160_000),
    9: (350.0, 80.0, 1_709_160_000),
    2**62: (-0.001, 0.0, -4000),
}
INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (NAN, 0.0),
    (0.0, NAN),
    (INF, 0.0),
    (5.0, 90.0),
    (0.0, -INF),
]


def to_utc_datetime(seconds):
    return datetime.datetime.fromtimestamp(seconds, datetime.UTC)


def position_reports(rng):
    rows = []
    for vessel_id, (lon, lat, t) in TRACK_STARTS.items():
        delta_lon = delta_lat = 0.0
        for _ in range(21 if vessel_id == 2**62 else 110):
            t += rng.choices([1, 60, 300, 1800, 1801, 90_000], [2, 40, 14, 2, 2, 0.3])[
                0
            ]
            if rng.random() < 0.15:
                delta_lon, delta_lat = rng.choice(
                    [(0, 0), (0, 0), (0.0039, 0.0007), (-0.0039, 0), (0, -0.0011)]
                )
            lon = round(lon + delta_lon, 5)
            lat = round(lat + delta_lat, 5)
            for _ in range(rng.choices([1, 2, 4], [20, 2, 1])[0]):
                positions = [
                    (lon, lat),
                    (round(lon + 1, 5), lat),
                    rng.choice(INVALID_POSITIONS),
                ]
                rows.append((vessel_id, t, *rng.choices(positions, [14, 1, 1])[0]))
    rows += [
        (None, 5, 0.0, 0.0),
        (0, None, 0.0, 0.0),
        (3, None, None, None),
        (4, 0, -0.0, -0.0),
    ]
    rng.shuffle(rows)
    return [
        (
            3 * index - 100,
            *row,
            rng.choice([None, NAN, INF, 0.0, 1.0, 2.0, 5.0, 9.5, 9.5, 102.3]),
            rng.choice([None, 360.0, 12.5]),
            rng.choice([None, -1, 0, 5, 15]),
            rng.choice([None, "", "NA", ' "a",\\\r\n']),
            rng.choice([None, 1, 2, 99]),
            to_utc_datetime(
                (row[1] or 0)
                + rng.choices([-0.001, 0, 2.5, 3600, 3600.001], [1, 9, 9, 5, 1])[0]
            ),
        )
        for index, row in enumerate(rows)
    ]


def generate_edge_case_rows(seed=0):
    """Return edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    reports = position_reports(rng)
    timestamp_formats = [
        "%Y-%m-%dT%H:%M:%SZ",
        " %Y-%m-%d %H:%M:%S.000001",
        "%d/%m/%Y %H:%M",
        "%d %b %Y %H:%M:%S",
        "%Y",
    ]
    lines = [
        ",".join("" if value is None else str(value) for value in row[1:5])
        for row in reports
    ]
    updates = [
        (
            n,
            rng.choice([target_row[0], 5000 + n % 7]),
            n % 4 == 0,
            *([None] * 4 if n % 4 == 0 else source_row[1:5]),
        )
        for n, (target_row, source_row) in enumerate(
            zip(reports[:20] * 2, reports[20:])
        )
    ]
    details = [
        (n, rng.choice([0, 7, 8, 77]), rng.choice([None, reports[n // 2][2]]))
        for n in range(30)
    ]
    details = [
        (*row, f"N{row[0]}", rng.choice([None, " ", "Tug ", "ALL"]), 1, None)
        for row in details
    ]
    return {
        "position_reports": reports,
        "hashed_reports": [
            (
                row[0],
                str(row[1] or ""),
                to_utc_datetime(row[2] or 0).strftime(rng.choice(timestamp_formats)),
                *row[3:7],
            )
            for row in reports
        ],
        "feed_lines": [
            ("a", 0, "shipid,t,lon,lat"),
            ("B", 0, " shipid ,t,lon,lat"),
            ("c", 0, ""),
        ]
        + [
            (rng.choice("aaaBBBcd"), 2 * n + 1, line)
            for n, line in enumerate([*lines, "", " ", "1,2"])
        ],
        "archive_records": [
            (
                5 * n,
                f"{n % 9},{line}"
                + rng.choice(["", ",1e1,0,NA", ',,5," a,""\n\n1,2,3"']),
            )
            for n, line in enumerate(
                [*lines, "07,31/12/1969 23:59:00,0,0", "7,soon,0,0"]
            )
        ]
        + [(1, "")],
        "report_updates": [
            (*row, to_utc_datetime(86400 * (row[0] % 3)))
            for row in updates + updates[:5]
        ],
        "vessel_details": details + details[:5],
        "ports": [
            (1, "a", 0.0, 0.0, 900.0),
            (2, "a", 0.02, 0.0, 1500.0),
            (3, "b", -180.0, -10.0, 700.0),
        ],
        "stations": [(1, "a", 0.0, 0.0, 2000.0), (2, "b", 180.0, -10.0, None)],
        "sea_zones": [
            (
                1,
                "a",
                "fairway",
                5.0,
                [(0.0, 0.0), (0.0, -1.0), (None, 3.0), (1.0, -1.0), (1.0, 0.0)],
            ),
            (
                2,
                "b",
                "reserve",
                None,
                [(-180.0, -50.0), (180.0, -50.0), (180.0, 85.0), (-180.0, 0.0)],
            ),
            (3, "c", "reserve", None, [(0.0, 0.0), (1.0, 0.0)]),
            (4, "d", "reserve", None, []),
        ],
        "cleaning_settings": [
            (1, "a", 20, 25.0, -0.5, 1800),
            (-2, "b", 0, 3.0, 0.5, 60),
            (3, "c", 999, 0.0, 0.0, 0),
        ],
    }


def write_tables(folder, rows_by_table):
    """Write every table to ``folder`` as Parquet. Tables not in ``rows_by_table`` are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            f"{folder}/{name}.parquet",
            write_statistics=False,
        )
    return folder
