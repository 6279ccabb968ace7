"""DuckDB SQL reference queries for the jobs in :mod:`wakeline.plans.diagnostics`."""

from wakeline.plans.shared_sql import (
    CLEANED_CTES,
    LEG_WINDOW,
    POINTS_CTES,
    TRACK_WINDOW,
    IS_VALID_POSITION,
    utc_date_sql,
    metres,
    add_steps_sql,
)

STATION_DAILY_QUALITY = f"""
    WITH heard AS (
        SELECT station_id, shipid, {utc_date_sql("epoch(received_at)")} AS received_day,
            CASE WHEN {IS_VALID_POSITION} THEN COLUMNS(['lon', 'lat']) END,
            (epoch_us(received_at) - t * 1000000) / 1e6 AS delay
        FROM position_reports WHERE station_id IS NOT NULL
    )
    SELECT station_id, received_day, station_name, count(*) AS n_reports,
        count(DISTINCT shipid) AS n_vessels, count(*) - count(h.lon) AS n_no_position,
        CASE WHEN range_m IS NOT NULL
            THEN count(*) FILTER ({metres("s.lon", "s.lat", "h.lon", "h.lat")} > range_m)
        END AS n_out_of_range,
        count(*) FILTER (delay > 3600) AS n_late, median(delay) AS median_delay_s
    FROM heard AS h LEFT JOIN stations AS s USING (station_id)
    GROUP BY station_id, received_day, station_name, range_m"""

DUPLICATE_CONFLICTS = f"""
    WITH {POINTS_CTES}
    SELECT shipid, t, f.report_id AS kept_report_id, count(*) AS n_copies,
        count(DISTINCT (p.given_lon, p.lat)) FILTER (p.x IS NOT NULL) AS n_positions,
        max({metres("f.lon", "f.lat", "p.lon", "p.lat")}) AS max_offset_m,
        bool_or(f.x IS NULL AND p.x IS NOT NULL) AS loses_position
    FROM placed AS p JOIN firsts AS f USING (shipid, t)
    GROUP BY ALL HAVING count(*) > 1"""

REPORTING_GAPS = f"""
    WITH {CLEANED_CTES}
    SELECT shipid, leg_seq, t - dt::BIGINT AS last_seen_t, t AS next_seen_t, dt::BIGINT AS gap_s,
        true_m AS moved_m, (
            SELECT count(*) FROM placed AS p
            WHERE p.shipid = c.shipid AND p.t > c.t - c.dt::BIGINT AND p.t < c.t
        ) AS n_rejected
    FROM cleaned AS c WHERE dt > 1800"""

REPORT_INTERVAL_HISTOGRAM = f"""
    WITH {POINTS_CTES},
    buckets AS (
        SELECT coalesce(nav_status, -1) AS nav_status, (2 ** floor(log2(dt)))::BIGINT AS bucket_low,
            count(*) AS n_steps
        FROM {add_steps_sql("firsts")} WHERE dt IS NOT NULL GROUP BY ALL
    )
    SELECT *, sum(n_steps) OVER (PARTITION BY nav_status ORDER BY bucket_low)
        / sum(n_steps) OVER (PARTITION BY nav_status) AS cum_share
    FROM buckets"""

MERCATOR_DISTORTION = f"""
    WITH {POINTS_CTES}
    SELECT (floor(lat / 10) * 10)::INTEGER AS lat_band, count(*) AS n_steps,
        sum(dist_m) AS planar_m, sum(true_m) AS true_m,
        sum(dist_m) / nullif(sum(true_m), 0) AS stretch,
        count(*) FILTER (speed > 25) AS n_fast_planar,
        count(*) FILTER (true_m / dt > 25) AS n_fast_true,
        count(*) FILTER (abs(lon - prev_lon) > 180) AS n_antimeridian
    FROM {add_steps_sql("points")} WHERE NOT is_start GROUP BY lat_band"""

REPORTED_SPEED_CHECK = f"""
    WITH {CLEANED_CTES}
    SELECT shipid, count(*) AS n_steps, avg(abs(true_m / dt * 3600 / 1852 - sog)) AS mean_abs_diff,
        median(true_m / dt * 3600 / 1852 / sog) AS median_ratio
    FROM cleaned WHERE NOT is_start AND sog >= 1 AND sog < 102.3 GROUP BY shipid"""

SHARED_ID_SUSPECTS = f"""
    WITH {POINTS_CTES},
    triples AS (
        SELECT *, lag(struct_pack(t, lon, lat)) OVER w AS a,
            lead(struct_pack(t, lon, lat)) OVER w AS b
        FROM points WINDOW w AS {TRACK_WINDOW}
    ),
    judged AS (
        SELECT shipid, t, t - a.t <= 1800 AND b.t - t <= 1800
            AND {metres("a.lon", "a.lat")} / (t - a.t) > 25
            AND {metres("b.lon", "b.lat")} / (b.t - t) > 25
            AND {metres("a.lon", "a.lat", "b.lon", "b.lat")} / (b.t - a.t) <= 25 AS flips
        FROM triples
    )
    SELECT shipid, count(*) AS n_points, count(*) FILTER (flips) AS n_flips,
        min(t) FILTER (flips) AS first_flip_t, max(t) FILTER (flips) AS last_flip_t
    FROM judged GROUP BY shipid HAVING n_flips >= 5 AND 20 * n_flips >= n_points"""

FROZEN_POSITION_RUNS = f"""
    WITH {POINTS_CTES},
    compared AS (
        SELECT *, given_lon = lag(given_lon) OVER w AND lat = lag(lat) OVER w
            AND t - lag(t) OVER w <= 1800 AS unchanged
        FROM points WINDOW w AS {TRACK_WINDOW}
    ),
    runs AS (SELECT *, count(CASE WHEN NOT unchanged THEN 1 END) OVER {TRACK_WINDOW} AS run FROM compared)
    SELECT shipid, min(t) AS start_t, max(t) AS end_t, count(*) AS n_rows,
        count(*) FILTER (sog >= 2 AND sog < 102.3) AS n_moving, given_lon AS lon, lat
    FROM runs GROUP BY shipid, run, given_lon, lat HAVING n_rows >= 3 AND 2 * n_moving > n_rows"""

REPAIR_ERROR_BACKTEST = f"""
    WITH {CLEANED_CTES},
    misses AS (
        SELECT dt / (lead(t) OVER w - lag(t) OVER w) AS share,
            sqrt((avg(x) OVER others - x) ** 2 + (avg(y) OVER others - y) ** 2) AS rolling_mean,
            sqrt(
                ((lead(x) OVER w - lag(x) OVER w) * share - dx) ** 2
                + ((lead(y) OVER w - lag(y) OVER w) * share - dy) ** 2
            ) AS linear
        FROM cleaned
        WINDOW w AS {LEG_WINDOW},
            others AS (
                PARTITION BY shipid, leg_seq ORDER BY t
                ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING EXCLUDE CURRENT ROW
            )
    )
    SELECT method, count(*) AS n_rows, avg(miss) AS mean_error_m,
        sqrt(avg(miss * miss)) AS rms_error_m, max(miss) AS max_error_m
    FROM misses UNPIVOT (miss FOR method IN (rolling_mean, linear))
    WHERE share IS NOT NULL GROUP BY method"""
