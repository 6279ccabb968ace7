"""DuckDB reference queries for :mod:`wakeline.plans.stages`."""

from wakeline.plans.shared_sql import (
    CLEANED_CTES,
    ROLLING_WINDOW,
    HASHED_TIMES_CTE,
    LEG_WINDOW,
    POINTS_CTES,
    SHIP_TYPES_CTE,
    IS_VALID_POSITION,
    MERCATOR_X,
    MERCATOR_Y,
    speed_outliers_sql,
    placed,
    add_steps_sql,
    anti_join_sql,
)

_RAW_STEPS = add_steps_sql(placed())
_POINT_STEPS_CTES = f"{POINTS_CTES}, steps AS {add_steps_sql('points')}"

STANDARDIZE_COLUMNS = """
    SELECT row_id, vessel_hash AS id, time_text AS t, lon_deg AS lon, lat_deg AS lat, sog, draught_m
    FROM hashed_reports"""

PARSE_TIMESTAMPS = f"""
    WITH {HASHED_TIMES_CTE}
    SELECT row_id, make_timestamp(micros) AS ts, micros / 1e6 AS t FROM hashed_times"""

EPOCH_SECONDS = (
    "SELECT report_id, epoch_us(received_at) / 1e6 AS received_s FROM position_reports"
)

PROJECT_MERCATOR = f"""
    SELECT report_id, if(isnan(lon), NULL, lon) AS lon, if(isnan(lat), NULL, lat) AS lat, {MERCATOR_X} AS x,
        {MERCATOR_Y} AS y
    FROM position_reports"""

DEDUP_REPORTS = """
    SELECT shipid, t, report_id, if(isnan(lon), NULL, lon) AS lon,
        if(isnan(lat), NULL, lat) AS lat, station_id,
        received_at, count(*) OVER (PARTITION BY shipid, t) AS n_copies
    FROM position_reports WHERE shipid IS NOT NULL AND t IS NOT NULL
    QUALIFY report_id = min(report_id) OVER (PARTITION BY shipid, t)"""

DROP_MISSING_COORDS = f"SELECT report_id, shipid, t, lon, lat FROM position_reports WHERE {IS_VALID_POSITION}"

DEDUP_AND_DROP_MISSING = (
    f"WITH {POINTS_CTES} SELECT report_id, shipid, t, lon, lat, x, y FROM points"
)

TIME_DELTAS = f"SELECT report_id, shipid, t, dt FROM {_RAW_STEPS}"

COORD_DELTAS = (
    f"WITH {_POINT_STEPS_CTES} SELECT report_id, shipid, t, dx, dy FROM steps"
)

POINT_SPEED = f"""
    WITH {_POINT_STEPS_CTES} SELECT report_id, shipid, t, dt, dx, dy, dist_m, speed FROM steps"""

POINT_SPEED_BY_LEG = f"""
    WITH {_POINT_STEPS_CTES}
    SELECT report_id, shipid, t, leg_seq, x, y,
        CASE WHEN NOT is_start THEN COLUMNS(['dt', 'dx', 'dy', 'dist_m', 'speed']) END
    FROM steps"""

HAVERSINE_SPEED = f"""
    WITH {_POINT_STEPS_CTES}
    SELECT report_id, shipid, t, dt, true_m AS dist_m, true_m / dt AS speed,
        true_m / dt * 3600 / 1852 AS speed_knots
    FROM steps"""

STEP_BEARING = f"""
    WITH {_POINT_STEPS_CTES}
    SELECT report_id, shipid, t, leg_seq,
        CASE WHEN NOT is_start AND (lon <> prev_lon OR lat <> prev_lat) THEN (360 + degrees(atan2(
            sin(radians(lon - prev_lon)) * cos(radians(lat)),
            cos(radians(prev_lat)) * sin(radians(lat))
                - sin(radians(prev_lat)) * cos(radians(lat)) * cos(radians(lon - prev_lon))
        ))) % 360 END AS bearing
    FROM steps"""

DROP_FAST_POINTS = f"""
    WITH {POINTS_CTES}
    SELECT report_id, points.shipid, points.t, drop_round, against_id, drop_speed
    FROM points LEFT JOIN {speed_outliers_sql("points")} USING (report_id)"""

FILTER_SPEED_OUTLIERS = f"""
    WITH {POINTS_CTES}
    SELECT report_id, shipid, t, dt, dist_m, speed
    FROM {add_steps_sql(anti_join_sql("points", speed_outliers_sql("points")))}"""

DROP_SLOW_POINTS = f"""
    WITH {POINTS_CTES}, not_fast AS {anti_join_sql("points", speed_outliers_sql("points"))}
    SELECT report_id, shipid, t, dt, dist_m, speed
    FROM {add_steps_sql(anti_join_sql("not_fast", speed_outliers_sql("not_fast", "< 0.5")))}"""

SPEED_FILTER_KNOTS = f"""
    WITH {POINTS_CTES}
    SELECT report_id, shipid, t, dt, dist_m, speed
    FROM {add_steps_sql(anti_join_sql("points", speed_outliers_sql("points", "* 3600 / 1852 > 25")))}"""

SPEED_FILTER_BY_SHIP_TYPE = f"""
    WITH {_POINT_STEPS_CTES}, {SHIP_TYPES_CTE},
    typed AS (
        SELECT * REPLACE (coalesce(ship_type, 'unknown') AS ship_type)
        FROM steps LEFT JOIN ship_types USING (shipid)
    ),
    limits AS (
        SELECT ship_type, coalesce(
            2 * quantile_cont(true_m / dt, 0.9) FILTER (NOT is_start AND true_m / dt >= 0.5), 25
        ) AS speed_limit
        FROM typed GROUP BY ship_type
    ),
    limited AS (
        SELECT report_id, shipid, t, lon, lat, x, y, ship_type, speed_limit
        FROM typed JOIN limits USING (ship_type)
    )
    SELECT report_id, shipid, t, ship_type, speed_limit
    FROM {anti_join_sql("limited", speed_outliers_sql("limited", "> speed_limit", on_sphere=True))}"""

LEG_STARTS = f"SELECT report_id, shipid, t, dt FROM {_RAW_STEPS} WHERE is_start"

SEGMENT_LEGS = f"SELECT report_id, shipid, t, leg_seq FROM {_RAW_STEPS}"

NUMBER_LEGS = f"SELECT report_id, shipid, t, leg_num FROM {_RAW_STEPS}"

LABEL_LEGS = f"""
    SELECT report_id, shipid, t, dt, is_start, leg_seq, leg_num
    FROM {_RAW_STEPS} WHERE track_rows > 20"""

DROP_SHORT_TRACKS = (
    f"SELECT report_id, shipid, t FROM {_RAW_STEPS} WHERE track_rows > 20"
)

_LONG_LEGS_CTES = f"""{_POINT_STEPS_CTES},
    long_legs AS (
        SELECT *, (row_number() OVER {LEG_WINDOW} - 1) // 1000 AS leg_part FROM steps
        QUALIFY count(*) OVER (PARTITION BY shipid, leg_seq) >= 20
    )"""

DROP_SHORT_LEGS = (
    f"WITH {_LONG_LEGS_CTES} SELECT report_id, shipid, t, leg_seq FROM long_legs"
)

SPLIT_LONG_LEGS = f"""
    WITH {_LONG_LEGS_CTES}
    SELECT shipid, leg_seq, leg_part, count(*) AS n_rows, min(t) AS start_t, max(t) AS end_t,
        arg_min(report_id, t) AS first_report_id, arg_max(report_id, t) AS last_report_id
    FROM long_legs GROUP BY ALL"""

ROLLING_MEAN_COORDS = f"""
    WITH {CLEANED_CTES}
    SELECT report_id, shipid, t, leg_seq, x, y, avg(x) OVER w AS x_mean, avg(y) OVER w AS y_mean
    FROM cleaned WINDOW w AS {ROLLING_WINDOW}"""

IMPUTE_COORDS = f"""
    WITH {POINTS_CTES}
    SELECT report_id, shipid, t, leg_seq, coalesce(x, avg(x) OVER w) AS x,
        coalesce(y, avg(y) OVER w) AS y, x IS NULL AND count(x) OVER w > 0 AS imputed
    FROM {add_steps_sql("firsts")} WINDOW w AS {ROLLING_WINDOW}"""

INTERPOLATE_REJECTED_COORDS = f"""
    WITH {CLEANED_CTES},
    between_kept AS (
        SELECT r.report_id, r.shipid, r.t, b.report_id AS before_id, a.report_id AS after_id,
            b.x, b.y, a.x - b.x AS dx, a.y - b.y AS dy,
            CASE WHEN a.leg_seq = b.leg_seq THEN (r.t - b.t) / greatest(a.t - b.t, 1) END AS share
        FROM {anti_join_sql("placed", "cleaned")} AS r
        ASOF LEFT JOIN cleaned AS b ON r.shipid = b.shipid AND r.t >= b.t
        ASOF LEFT JOIN cleaned AS a ON r.shipid = a.shipid AND r.t <= a.t
    )
    SELECT report_id, shipid, t, before_id, after_id, x + share * dx AS x, y + share * dy AS y
    FROM between_kept"""

DESCRIBE_NUMERIC = """
    SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
        quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
        max(v) AS max_value
    FROM (
        SELECT column_name, CASE WHEN isfinite(number) THEN number END AS v
        FROM (SELECT t::DOUBLE AS t, lon, lat, sog, cog FROM position_reports)
        UNPIVOT INCLUDE NULLS (number FOR column_name IN (t, lon, lat, sog, cog))
    )
    GROUP BY column_name"""
