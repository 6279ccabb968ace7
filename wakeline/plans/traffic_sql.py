"""DuckDB SQL reference queries for the jobs in :mod:`wakeline.plans.traffic`."""

from wakeline.plans.shared_sql import (
    CLEANED_CTES,
    SHIP_TYPES_CTE,
    TRACK_WINDOW,
    utc_date_sql,
    join_zones_sql,
    metres,
)

TRAFFIC_DENSITY_GRID = f"""
    WITH {CLEANED_CTES}
    SELECT floor(16 * lon)::INTEGER AS cell_x, floor(16 * lat)::INTEGER AS cell_y,
        count(*) AS n_reports, count(DISTINCT shipid) AS n_vessels,
        sum(if(is_start, 0, dt))::BIGINT AS vessel_seconds,
        sum(if(is_start, 0, dist_m)) / nullif(vessel_seconds, 0) AS mean_speed
    FROM cleaned GROUP BY cell_x, cell_y"""

FLEET_DISTANCE_ROLLUP = f"""
    WITH {CLEANED_CTES}, {SHIP_TYPES_CTE},
    steps AS (
        SELECT shipid, coalesce(ship_type, 'unknown') AS kind, {utc_date_sql("t")}::VARCHAR AS day, dt,
            true_m
        FROM cleaned LEFT JOIN ship_types USING (shipid) WHERE NOT is_start
    )
    SELECT coalesce(kind, 'ALL') AS ship_type, coalesce(day, 'ALL') AS sail_day,
        count(DISTINCT shipid) AS n_vessels, sum(dt)::BIGINT AS tracked_s, sum(true_m) AS distance_m
    FROM steps GROUP BY CUBE (kind, day)"""

PORT_CALL_CTES = f"""{CLEANED_CTES},
    nearest AS (
        SELECT report_id, first(port_id ORDER BY distance, port_id) AS port_id
        FROM (
            SELECT report_id, port_id, radius_m,
                {metres("p.lon", "p.lat", "c.lon", "c.lat")} AS distance
            FROM cleaned AS c JOIN ports AS p
                ON c.lat BETWEEN p.lat - radius_m / 100000 AND p.lat + radius_m / 100000
        )
        WHERE distance <= radius_m GROUP BY report_id
    ),
    located AS (
        SELECT *, row_number() OVER {TRACK_WINDOW}
            - row_number() OVER (PARTITION BY shipid, port_id ORDER BY t) AS stay
        FROM cleaned LEFT JOIN nearest USING (report_id)
    ),
    calls AS (
        SELECT shipid, min(t) AS arrive_t, max(t) AS depart_t, port_id, count(*) AS n_rows,
            min(leg_seq) AS leg_seq
        FROM located WHERE port_id IS NOT NULL
        GROUP BY shipid, port_id, stay HAVING depart_t - arrive_t >= 600
    )"""

PORT_CALLS = f"WITH {PORT_CALL_CTES} SELECT * EXCLUDE (leg_seq) FROM calls"

PORT_FLOWS = f"""
    WITH {PORT_CALL_CTES},
    voyages AS (
        SELECT shipid, lag(port_id) OVER w AS from_port_id, port_id AS to_port_id,
            arrive_t - lag(depart_t) OVER w AS passage_s
        FROM calls WINDOW w AS (PARTITION BY shipid ORDER BY arrive_t)
    )
    SELECT from_port_id, to_port_id, count(*) AS n_voyages, count(DISTINCT shipid) AS n_vessels,
        min(passage_s) AS min_passage_s, median(passage_s) AS median_passage_s
    FROM voyages WHERE from_port_id <> to_port_id GROUP BY ALL"""

ZONE_VISITS = f"""
    WITH {CLEANED_CTES},
    numbered AS (SELECT *, row_number() OVER {TRACK_WINDOW} AS place FROM cleaned),
    inside AS (
        SELECT *, place - row_number() OVER (PARTITION BY zone_id, shipid ORDER BY t) AS visit
        FROM {join_zones_sql("numbered")}
    )
    SELECT zone_id, shipid, min(t) AS enter_t, max(t) AS exit_t, count(*) AS n_rows,
        CASE WHEN limit_knots IS NOT NULL
            THEN count(*) FILTER (sog > limit_knots AND sog < 102.3) END AS n_over_limit
    FROM inside GROUP BY zone_id, shipid, leg_seq, visit, limit_knots"""

CLOSE_ENCOUNTERS = f"""
    WITH {PORT_CALL_CTES},
    at_sea AS (SELECT shipid, t, lon, lat FROM located WHERE port_id IS NULL),
    contacts AS (
        SELECT a.shipid AS shipid_a, b.shipid AS shipid_b, least(a.t, b.t) AS t,
            {metres("a.lon", "a.lat", "b.lon", "b.lat")} AS distance
        FROM at_sea AS a JOIN at_sea AS b ON b.t BETWEEN a.t - 60 AND a.t + 60
    )
    SELECT shipid_a, shipid_b, {utc_date_sql("t")} AS contact_day, count(*) AS n_contacts,
        min(t) AS first_t, max(t) AS last_t, min(distance) AS min_dist_m
    FROM contacts WHERE shipid_b - shipid_a > 0 AND distance <= 500 GROUP BY ALL"""

SIMILAR_LEGS = f"""
    WITH {CLEANED_CTES},
    footprints AS (
        SELECT *, count(*) OVER (PARTITION BY shipid, leg_seq) AS size
        FROM (SELECT DISTINCT shipid, leg_seq, floor(64 * lon) AS cx, floor(64 * lat) AS cy
            FROM cleaned)
        QUALIFY size >= 10
    ),
    overlapping AS (
        SELECT a.shipid, a.leg_seq, b.shipid AS other_shipid, b.leg_seq AS other_leg_seq,
            count(*) / (min(a.size + b.size) - count(*)) AS similarity
        FROM footprints AS a JOIN footprints AS b USING (cx, cy)
        WHERE a.shipid <> b.shipid GROUP BY ALL
    )
    SELECT shipid, leg_seq, (row_number() OVER (
            PARTITION BY shipid, leg_seq ORDER BY similarity DESC, other_shipid, other_leg_seq
        ))::INTEGER AS match_rank, other_shipid, other_leg_seq, similarity
    FROM overlapping WHERE similarity >= 0.5 QUALIFY match_rank <= 3"""

STOP_AREA_CLUSTERS = f"""
    WITH {CLEANED_CTES},
    still AS (
        SELECT shipid, floor(256 * lon)::INTEGER AS cell_x, floor(256 * lat)::INTEGER AS cell_y
        FROM cleaned WHERE NOT is_start AND speed < 0.5
    ),
    cells AS (SELECT cell_x, cell_y, count(*) AS n_still
        FROM still GROUP BY ALL HAVING n_still >= 10),
    labelled AS (
        WITH RECURSIVE reach AS (
            SELECT cell_x, cell_y, [cell_x, cell_y] AS origin FROM cells
            UNION
            SELECT c.cell_x, c.cell_y, origin FROM reach AS r JOIN cells AS c
                ON abs(c.cell_x - r.cell_x) <= 1 AND abs(c.cell_y - r.cell_y) <= 1
        )
        SELECT cell_x, cell_y, min(origin) AS area FROM reach GROUP BY ALL
    ),
    areas AS (
        SELECT area, count(DISTINCT (cell_x, cell_y)) AS area_cells,
            count(DISTINCT shipid) AS area_vessels
        FROM still JOIN labelled USING (cell_x, cell_y) GROUP BY area
    )
    SELECT cell_x, cell_y, n_still, area[1] AS area_x, area[2] AS area_y, area_cells, area_vessels
    FROM cells JOIN labelled USING (cell_x, cell_y) JOIN areas USING (area)"""
