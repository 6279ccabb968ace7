"""Helpers for building small inputs and for comparing results."""

import inspect
import re
from contextlib import contextmanager
from importlib import import_module

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.operators.cleaning import clean
from wakeline.operators.normalize import as_tracks
from wakeline.session import session_settings
from wakeline.settings import CleaningSettings
from wakeline.sources.tables import SCHEMAS

REPORTS_SCHEMA = "row_id bigint, id bigint, t bigint, lon double, lat double"
JOB_MODULES = (
    "cleaning",
    "stages",
    "files",
    "maintenance",
    "diagnostics",
    "tracks",
    "traffic",
    "live",
)


def frame(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow so later scans don't need Python workers."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def reports(spark, rows, extra_schema=""):
    """Create standard reports from ``(id, t, lon, lat, ...)`` tuples, numbered in input order."""
    return frame(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows)],
        REPORTS_SCHEMA + extra_schema,
    )


def cleaned(spark, rows, extra_schema="", **settings):
    """Create cleaned tracks from report tuples, with no speed or length limits by default."""
    cleaning_settings = CleaningSettings(
        **{"min_rows": 0, "max_speed": float("inf"), **settings}
    )
    return clean(as_tracks(reports(spark, rows, extra_schema)), cleaning_settings)


def values(df, *columns, by=None):
    """Collect columns as tuples (scalars for one column), sorted on ``by`` or else by value."""
    rows = sorted(
        df.collect(), key=lambda row: [row[name] for name in ([by] if by else columns)]
    )
    selected = [tuple(row[name] for name in columns) for row in rows]
    return selected if len(columns) > 1 else [value for (value,) in selected]


def metres(lon1, lat1, lon2, lat2):
    """Compute the great-circle distance in metres from the angle between two unit vectors."""

    def to_unit_vector(lon, lat):
        lon, lat = np.radians(lon), np.radians(lat)
        return np.array(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    a = to_unit_vector(lon1, lat1)
    b = to_unit_vector(lon2, lat2)
    return 6371008.8 * 2 * np.arctan2(np.linalg.norm(a - b), np.linalg.norm(a + b))


@contextmanager
def executed_plans(spark, mode="simple"):
    """Yield a list that is populated on exit with the final plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    explain_conf = {
        "spark.sql.ui.explainMode": mode,
        "spark.sql.debug.maxToStringFields": "200",
    }
    with session_settings(spark, explain_conf):
        yield plans
    for execution in map(
        status_store.execution, range(previous_id + 1, get_last_execution_id() + 1)
    ):
        plan = execution.get().physicalPlanDescription()
        plans.append(re.sub(r"(?s)== Initial Plan ==.*?(\n\n|\Z)", "", plan))


def discover_jobs(module_name):
    """Return the public job functions defined in a ``wakeline.plans`` module, keyed by name."""
    module = import_module(f"wakeline.plans.{module_name}")
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_jobs_with_sql():
    """Return ``{name: (job, statement)}`` for each job that has a matching SQL statement."""
    return {
        name: (job, statement)
        for module in JOB_MODULES
        for name, job in discover_jobs(module).items()
        if (
            statement := getattr(
                import_module(f"wakeline.plans.{module}_sql"), name.upper(), None
            )
        )
    }


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables are equal, ignoring row order and floating-point rounding."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-6, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.to_pylist(), expected_col.to_pylist(), err_msg=name
            )


def _normalize_table(table):
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
