"""Normalize provider data to the standard schema, units and grouping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from wakeline.functions.geo import mercator_x, mercator_y, is_valid_position, wrap_lon
from wakeline.functions.numbers import is_finite, nan_to_null
from wakeline.functions.times import (
    ANY_SECONDS,
    DATE_SECONDS,
    DEFAULT_TIME_PARSING,
    WHOLE_SECONDS,
    TimeParsingConfig,
    epoch_seconds,
)
from wakeline.scaling.ordered import OrderedGroups
from wakeline.scaling.workspace import materialize_with_counts
from wakeline.settings import DEFAULT_ROLES, Roles

# Names reserved for columns derived during cleaning.
_DERIVED_COLUMNS = frozenset(
    "x y dt dx dy dist_m speed speed_knots is_start leg_seq leg_num leg_part long_enough "
    "reason duplicate_of rejected imputed x_mean y_mean".split()
)
_DERIVED_PREFIXES = ("_", "prev_")


def rename_role_columns(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Rename the role columns to ``id``, ``t``, ``lon``, ``lat`` and ``row_id``.

    Other columns are preserved. Those that cleaning would overwrite are prefixed, so a provider's
    ``speed`` becomes ``input_speed``.

    Raises:
        ValueError: A role column is missing, is mapped to two roles, or its new name is taken.
    """
    input_columns = [name.lower() for name in df.columns]
    role_by_column: dict[str, str] = {}
    for role, column in asdict(roles).items():
        if input_columns.count(column.lower()) != 1:
            raise ValueError(
                f"need exactly one column {column!r} for {role!r} in {df.columns}"
            )
        if role_by_column.setdefault(column.lower(), role) != role:
            raise ValueError(f"column {column!r} is given for more than one role")
    for role in role_by_column.values():
        if role in input_columns and role not in role_by_column:
            raise ValueError(
                f"cannot rename {getattr(roles, role)!r}: a column {role!r} exists"
            )

    def get_output_name(name: str) -> str:
        is_reserved = name.lower() in _DERIVED_COLUMNS or name.lower().startswith(
            _DERIVED_PREFIXES
        )
        if is_reserved and name.lower() not in role_by_column:
            while name.lower() in input_columns:
                name = f"input_{name}"
        return role_by_column.get(name.lower(), name)

    return df.toDF(*map(get_output_name, df.columns))


def standardize(
    df: DataFrame,
    roles: Roles = DEFAULT_ROLES,
    time_config: TimeParsingConfig = DEFAULT_TIME_PARSING,
) -> DataFrame:
    """Apply :func:`rename_role_columns`, then :func:`cast_role_columns`."""
    return cast_role_columns(rename_role_columns(df, roles), time_config)


def cast_role_columns(
    df: DataFrame, time_config: TimeParsingConfig = DEFAULT_TIME_PARSING
) -> DataFrame:
    """Cast ``t`` to epoch seconds and coordinates to doubles. Unparseable values become null."""
    if not isinstance(df.schema["row_id"].dataType, IntegralType):
        raise ValueError(
            "the column for row_id must number the rows with whole numbers"
        )
    columns = {
        name: nan_to_null(F.col(name).try_cast("double")) for name in ("lon", "lat")
    }
    columns["t"] = epoch_seconds(F.col("t"), df.schema["t"].dataType, time_config)
    if isinstance(df.schema["id"].dataType, StringType):
        columns["id"] = F.nullif("id", F.lit(""))
    return df.withColumns(columns)


def cast_and_materialize_roles(
    df: DataFrame, time_config: TimeParsingConfig = DEFAULT_TIME_PARSING
) -> tuple[DataFrame, int]:
    """Return the result of :func:`cast_role_columns` and the number of unparseable time strings.

    String parsing is expensive, so the result is materialized when ``t`` is a string. Times parsed
    to the widest type are downcast to the narrowest lossless one, so that whole seconds are
    written out unchanged.
    """
    if not isinstance(df.schema["t"].dataType, StringType):
        return cast_role_columns(df, time_config), 0
    t = F.col("t")
    converted = cast_role_columns(
        df.withColumn("_had_time", F.trim(t) != ""), time_config
    )
    time_type = converted.schema["t"].dataType
    narrower_types = (WHOLE_SECONDS, DATE_SECONDS) if time_type == ANY_SECONDS else ()
    reports, (n_unparseable, *n_changed) = materialize_with_counts(
        converted,
        F.count_if(F.col("_had_time") & t.isNull()),
        *(F.count_if(~t.try_cast(dtype).eqNullSafe(t)) for dtype in narrower_types),
    )
    time_type = next(
        (dtype for dtype, n in zip(narrower_types, n_changed) if not n), time_type
    )
    return reports.withColumn("t", t.cast(time_type)).drop("_had_time"), n_unparseable


def has_id_and_time() -> Column:
    """Check that a report has the vessel ID and timestamp needed to assign it to a track."""
    return F.col("id").isNotNull() & F.col("t").isNotNull()


def has_position(project: bool = True) -> Column:
    """Check that a report's position is valid, in degrees if ``project`` and otherwise in metres."""
    if project:
        return is_valid_position()
    return F.coalesce(is_finite("lon") & is_finite("lat"), F.lit(False))


def position_columns(project: bool = True) -> dict[str, Column]:
    """Return wrapped ``lon``, ``lat`` and Web Mercator ``x`` and ``y``, all null if invalid."""
    lon = wrap_lon("lon") if project else F.col("lon")
    lat = F.col("lat")
    x, y = (mercator_x(lon), mercator_y(lat)) if project else (lon, lat)
    is_valid = has_position(project)
    columns = {"lon": lon, "lat": lat, "x": x, "y": y}
    return {name: F.when(is_valid, value) for name, value in columns.items()}


def project_mercator(reports: DataFrame) -> DataFrame:
    """Add ``x`` and ``y`` in metres, leaving ``lon`` and ``lat`` unchanged."""
    position = position_columns()
    return reports.withColumns({"x": position["x"], "y": position["y"]})


def as_tracks(reports: DataFrame, keys: Sequence[str] = ("id",)) -> OrderedGroups:
    """Group reports by ``keys``, ordered by ``t`` and ``row_id``, dropping null IDs and times."""
    tracks = OrderedGroups.of(
        reports.where(F.col("id").isNotNull()), keys, ["t", "row_id"]
    )
    return tracks.where(F.col("t").isNotNull())
