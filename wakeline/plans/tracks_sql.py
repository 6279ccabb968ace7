"""DuckDB SQL reference queries for the jobs in :mod:`wakeline.plans.tracks`."""

from wakeline.plans.shared_sql import CLEANED_CTES, LEG_WINDOW, TRACK_WINDOW, metres

LEG_SUMMARIES = f"""
    WITH {CLEANED_CTES},
    legs AS (
        SELECT shipid, leg_seq, leg_num, count(*) AS n_rows, min(t) AS start_t, max(t) AS end_t,
            arg_min(lon, t) AS start_lon, arg_min(lat, t) AS start_lat,
            arg_max(lon, t) AS end_lon, arg_max(lat, t) AS end_lat,
            sum(if(is_start, 0, true_m)) AS path_m,
            max(true_m / dt) FILTER (NOT is_start) AS max_speed
        FROM cleaned GROUP BY ALL
    )
    SELECT * EXCLUDE (max_speed),
        {metres("start_lon", "start_lat", "end_lon", "end_lat")} AS direct_m,
        path_m / nullif(end_t - start_t, 0) AS mean_speed, max_speed
    FROM legs"""

LEG_GEOMETRIES = f"""
    WITH {CLEANED_CTES},
    pieces AS (
        SELECT *, (row_number() OVER {LEG_WINDOW} - 1) // 1000 AS leg_part,
            replace(printf('%.5f %.5f', lon, lat), '-0.00000', '0.00000') AS pair
        FROM cleaned
    )
    SELECT shipid, leg_seq, leg_part, count(*) AS n_rows,
        if(count(*) = 1, 'POINT (', 'LINESTRING (') || string_agg(pair, ', ' ORDER BY t)
            || ')' AS wkt
    FROM pieces GROUP BY ALL"""

RESAMPLE_LEGS = f"""
    WITH {CLEANED_CTES},
    ticks AS (
        SELECT shipid, 300 * unnest(generate_series(first, last)) AS grid_t
        FROM (
            SELECT shipid, ceil(min(t) / 300)::BIGINT AS first, floor(max(t) / 300)::BIGINT AS last
            FROM cleaned GROUP BY shipid, leg_seq
        )
    )
    SELECT g.shipid, grid_t, b.leg_seq,
        b.x + (a.x - b.x) * (grid_t - b.t) / greatest(a.t - b.t, 1) AS x,
        b.y + (a.y - b.y) * (grid_t - b.t) / greatest(a.t - b.t, 1) AS y, grid_t = b.t AS observed
    FROM ticks AS g
    ASOF JOIN cleaned AS b ON g.shipid = b.shipid AND grid_t >= b.t
    ASOF JOIN cleaned AS a ON g.shipid = a.shipid AND grid_t <= a.t"""

STOP_EPISODES = f"""
    WITH {CLEANED_CTES},
    episodes AS (
        SELECT *, count(CASE WHEN is_start OR speed >= 0.5 THEN 1 END) OVER {TRACK_WINDOW} AS episode
        FROM cleaned
    )
    SELECT shipid, min(t) AS start_t, max(t) AS end_t, leg_seq, count(*) AS n_rows,
        avg(lon) AS lon, avg(lat) AS lat
    FROM episodes GROUP BY shipid, leg_seq, episode HAVING end_t - start_t >= 900"""

SHARP_TURNS = f"""
    WITH {CLEANED_CTES},
    courses AS (
        SELECT *, CASE WHEN NOT is_start AND dist_m >= 100
            THEN (degrees(atan2(dx, dy)) + 360) % 360 END AS course_in
        FROM cleaned
    )
    SELECT report_id, shipid, t, leg_seq, course_in, lead(course_in) OVER {LEG_WINDOW} AS course_out,
        180 - abs(abs(course_out - course_in) - 180) AS turn_deg
    FROM courses QUALIFY turn_deg > 60"""

ATTACH_VESSEL_DETAILS = """
    WITH declared AS (
        SELECT * FROM vessel_details WHERE t IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY shipid, t ORDER BY detail_id DESC) = 1
    )
    SELECT report_id, r.shipid, r.t, detail_id, ship_name,
        nullif(lower(trim(ship_type, ' ')), '') AS ship_type, draught_m
    FROM (SELECT * FROM position_reports WHERE shipid IS NOT NULL AND t IS NOT NULL) AS r
    ASOF LEFT JOIN declared AS d ON r.shipid = d.shipid AND r.t >= d.t"""
