"""DuckDB SQL reference queries for the jobs in :mod:`wakeline.plans.cleaning`."""

from wakeline.plans.shared_sql import (
    CLEANED_CTES,
    FEED_CTES,
    ROLLING_WINDOW,
    HASHED_TIMES_CTE,
    LEG_WINDOW,
    POINTS_CTES,
    RECORDS_CTE,
    REJECTION_REASON_CTES,
    speed_outliers_sql,
    add_steps_sql,
    build_cleaned_ctes,
    anti_join_sql,
)

CLEAN_TRACKS = f"""
    WITH {CLEANED_CTES}
    SELECT report_id, shipid, t, lon, lat, sog, cog, nav_status, destination, station_id,
        received_at, x, y, dt, dx, dy, dist_m, speed, leg_seq, leg_num
    FROM cleaned"""

CLEAN_CSV_FEED = f"""
    WITH {FEED_CTES},
    renamed AS (SELECT row_id AS report_id, id AS shipid, t, lon, lat FROM loaded),
    {build_cleaned_ctes("renamed")}
    SELECT report_id AS row_id, shipid AS id, t, lon, lat, x, y, dt, dx, dy, dist_m, speed, leg_num
    FROM cleaned"""

CLEAN_CSV_FILE = rf"""
    WITH {RECORDS_CTE},
    renamed AS (
        SELECT report_id, fields[1]::BIGINT AS source_index, trim(fields[2], ' ') AS shipid,
            CASE WHEN regexp_full_match(fields[3], ' *[+-]?\d+ *') THEN fields[3]::BIGINT
                ELSE abs(epoch(try_strptime(trim(fields[3], ' '), '%d/%m/%Y %H:%M:%S')))::BIGINT
            END AS t,
            try_cast(fields[4] AS DOUBLE) AS lon, try_cast(fields[5] AS DOUBLE) AS lat,
            fields[6]::DOUBLE AS sog, fields[7]::INTEGER AS nav_status, fields[8] AS destination
        FROM records
    ),
    {build_cleaned_ctes("renamed")}
    SELECT report_id AS row_id, source_index, shipid AS id, t, lon, lat, sog, nav_status,
        destination, x, y, dt, dx, dy, dist_m, speed, leg_num
    FROM cleaned"""

CLEAN_HASHED_TRACKS = f"""
    WITH {HASHED_TIMES_CTE},
    renamed AS (
        SELECT row_id AS report_id, nullif(vessel_hash, '') AS shipid, micros * 0.000001 AS t,
            lon_deg AS lon, lat_deg AS lat, micros, sog, draught_m
        FROM hashed_times
    ),
    {build_cleaned_ctes("renamed")}
    SELECT report_id AS row_id, shipid AS id, make_timestamp(micros) AS ts, sog, draught_m,
        x, y, dt, dist_m, speed, leg_num
    FROM cleaned"""

CLEAN_TRACKS_AS_DOCUMENTED = f"""
    WITH {POINTS_CTES}, too_fast AS {speed_outliers_sql("points", "* 3600 / 1852 > 25", on_sphere=True)}
    SELECT report_id, shipid, t, leg_seq, (row_number() OVER {LEG_WINDOW} - 1) // 1000 AS leg_part,
        CASE WHEN NOT is_start THEN dt END AS dt,
        CASE WHEN NOT is_start THEN true_m END AS dist_m,
        CASE WHEN NOT is_start THEN true_m / dt * 3600 / 1852 END AS speed_knots
    FROM {add_steps_sql(anti_join_sql("points", "too_fast"))}
    QUALIFY count(*) OVER (PARTITION BY shipid, leg_seq) >= 20"""

_MASKED = f"""{CLEANED_CTES},
    blanked AS (
        SELECT report_id, p.shipid, p.t, c.lon, c.lat, c.x, c.y, p.nav_status, p.destination
        FROM placed AS p LEFT JOIN cleaned AS c USING (report_id)
    ),
    masked AS (
        SELECT *, avg(x) OVER {ROLLING_WINDOW} AS x_mean, avg(y) OVER {ROLLING_WINDOW} AS y_mean
        FROM {add_steps_sql("blanked")} WHERE track_rows > 20
    )"""

MASK_REJECTED_COORDS = f"""
    WITH {_MASKED}
    SELECT report_id, shipid, t, lon, lat, x, y, nav_status, destination, dt, leg_num FROM masked"""

REPAIR_TRACKS = f"""
    WITH {_MASKED}
    SELECT report_id, shipid, t,
        coalesce(lon, degrees(x_mean / 6378137)) AS lon,
        coalesce(lat, degrees(2 * atan(exp(y_mean / 6378137)) - pi() / 2)) AS lat,
        coalesce(x, x_mean) AS x, coalesce(y, y_mean) AS y, dt, leg_num,
        x IS NULL AS rejected, x IS NULL AND x_mean IS NOT NULL AS imputed
    FROM masked"""

MISSING_COORD_COUNTS = f"""
    WITH {_MASKED},
    flags AS (
        SELECT 'loaded' AS stage, isfinite(lon) IS NOT true AS no_lon,
            (abs(lat) < 90) IS NOT true AS no_lat
        FROM position_reports WHERE shipid IS NOT NULL AND t IS NOT NULL
        UNION ALL SELECT 'masked', x IS NULL, y IS NULL FROM masked
        UNION ALL SELECT 'repaired', x_mean IS NULL, y_mean IS NULL FROM masked
    )
    SELECT stage, count(no_lon) AS n_rows, count(*) FILTER (no_lon) AS missing_lon,
        count(*) FILTER (no_lat) AS missing_lat,
        count(*) FILTER (no_lon OR no_lat) AS missing_either
    FROM (VALUES ('loaded'), ('masked'),
        ('repaired')) AS stages (stage) LEFT JOIN flags USING (stage)
    GROUP BY stage"""

STAGE_ROW_COUNTS = f"""
    WITH {REJECTION_REASON_CTES},
    stages (stage_no, stage) AS (
        VALUES (1, 'no_id_or_time'), (2, 'duplicate'), (3, 'no_position'), (4, 'too_fast'),
            (5, 'too_slow'), (6, 'short_track')
    ),
    counted AS (
        SELECT stage_no, stage, count(reason) AS rows_dropped,
            (SELECT count(*) FROM verdicts)
                - sum(count(reason)) OVER (ORDER BY stage_no) AS rows_out
        FROM stages LEFT JOIN verdicts ON reason = stage GROUP BY stage_no, stage
        UNION ALL SELECT 7, 'total', count(reason), count(*) - count(reason) FROM verdicts
    )
    SELECT stage_no, stage, (rows_out + rows_dropped)::BIGINT AS rows_in, rows_dropped,
        rows_out::BIGINT AS rows_out
    FROM counted"""

REJECTED_ROWS = f"""
    WITH {REJECTION_REASON_CTES}
    SELECT report_id, shipid, t, reason,
        CASE WHEN reason = 'duplicate' THEN min(report_id) OVER (PARTITION BY shipid, t) END
            AS duplicate_of
    FROM verdicts QUALIFY reason IS NOT NULL"""

VESSEL_QUALITY_SCORECARD = f"""
    WITH {REJECTION_REASON_CTES}
    SELECT shipid, count(*) AS n_reports,
        count(*) FILTER (reason = 'no_id_or_time') AS n_no_time,
        count(*) FILTER (reason = 'duplicate') AS n_duplicate,
        count(*) FILTER (reason = 'no_position') AS n_no_position,
        count(*) FILTER (reason = 'too_fast') AS n_too_fast,
        count(*) FILTER (reason = 'short_track') AS n_short_track,
        count(*) FILTER (reason IS NULL) AS n_kept, n_kept / n_reports AS kept_share
    FROM verdicts WHERE shipid IS NOT NULL GROUP BY shipid"""

_MEASURES = "t, x, y, sog, cog, dt, dx, dy, dist_m, speed"

QUALITY_REPORT = f"""
    WITH {CLEANED_CTES},
    variants AS (
        SELECT 'raw' AS variant, {_MEASURES} FROM {add_steps_sql("placed")}
        UNION ALL SELECT 'cleaned', {_MEASURES} FROM cleaned
    ),
    cells AS (
        SELECT variant, column_name, CASE WHEN isfinite(number) THEN number END AS v
        FROM (SELECT * REPLACE (t::DOUBLE AS t) FROM variants)
        UNPIVOT INCLUDE NULLS (number FOR column_name IN ({_MEASURES}))
    )
    SELECT variant, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
        min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM cells GROUP BY ALL"""

_VARIANTS = f"""{CLEANED_CTES},
    variants AS (
        SELECT 'raw_track' AS variant, -1::BIGINT AS leg_seq, report_id, shipid, t, lon, lat, x, y
        FROM placed
        UNION ALL SELECT 'clean_track', -1, report_id, shipid, t, lon, lat, x, y FROM cleaned
        UNION ALL SELECT 'clean_leg', leg_seq, report_id, shipid, t, lon, lat, x, y FROM cleaned
    ),
    changes AS (
        SELECT *, (t - lag(t) OVER w)::DOUBLE AS dt, x - lag(x) OVER w AS dx,
            y - lag(y) OVER w AS dy,
            lon = lag(lon) OVER w AS same_lon, lat = lag(lat) OVER w AS same_lat
        FROM variants WINDOW w AS (PARTITION BY variant, shipid, leg_seq ORDER BY t, report_id)
    )"""

ZERO_MOTION_SHARE = f"""
    WITH {_VARIANTS}
    SELECT variant, shipid, leg_seq, count(*) AS n_rows,
        100 * count(*) FILTER (same_lon) / n_rows AS pct_zero_dx,
        100 * count(*) FILTER (same_lat) / n_rows AS pct_zero_dy,
        100 * count(*) FILTER (same_lon AND same_lat AND dt > 0) / n_rows AS pct_zero_speed
    FROM changes GROUP BY variant, shipid, leg_seq"""

CUMULATIVE_TRAVEL = f"""
    WITH {_VARIANTS}
    SELECT variant, report_id, shipid, leg_seq, dt, dx, dy,
        CASE WHEN dt IS NOT NULL THEN sum(dt) OVER w END AS dt_cum,
        CASE WHEN dx IS NOT NULL THEN sum(sqrt(dx * dx + dy * dy)) OVER w END AS dist_cum
    FROM changes WINDOW w AS (PARTITION BY variant, shipid, leg_seq ORDER BY t, report_id)"""

SETTINGS_SWEEP = f"""
    WITH {POINTS_CTES},
    copies AS (
        SELECT report_id, shipid, t, lon, lat, x, y,
            unnest((SELECT list(s) FROM cleaning_settings AS s), recursive := true)
        FROM points
    ),
    trials AS (SELECT * REPLACE (settings_id || '/' || shipid AS shipid) FROM copies),
    too_fast AS {speed_outliers_sql("trials", "> max_speed", "leg_gap")},
    not_fast AS {anti_join_sql("trials", "too_fast")},
    too_slow AS {speed_outliers_sql("not_fast", "< min_speed", "leg_gap")},
    outcomes AS (
        SELECT settings_id, shipid, is_start, if(track_rows > min_rows, 'kept', 'short') AS fate
        FROM {add_steps_sql(anti_join_sql("not_fast", "too_slow"), "leg_gap")}
        UNION ALL SELECT settings_id, shipid, false, 'fast' FROM too_fast
        UNION ALL SELECT settings_id, shipid, false, 'slow' FROM too_slow
    )
    SELECT settings_id, count(*) FILTER (fate = 'fast') AS n_too_fast,
        count(*) FILTER (fate = 'slow') AS n_too_slow, count(*) FILTER (fate = 'short') AS n_short,
        count(*) FILTER (fate = 'kept') AS n_kept,
        count(DISTINCT shipid) FILTER (fate = 'kept') AS n_vessels,
        count(*) FILTER (fate = 'kept' AND is_start) AS n_legs
    FROM cleaning_settings LEFT JOIN outcomes USING (settings_id) GROUP BY settings_id"""
