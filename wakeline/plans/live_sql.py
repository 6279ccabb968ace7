"""DuckDB reference queries for the final results of :mod:`wakeline.plans.live`."""

from wakeline.plans.shared_sql import (
    FEED_CTES,
    IS_VALID_POSITION,
    join_zones_sql,
    placed,
    add_steps_sql,
    build_cleaned_ctes,
)

_ON_TIME_CTE = """
    timely AS (
        SELECT * FROM position_reports
        WHERE shipid IS NOT NULL AND epoch_us(received_at) - t * 1000000 BETWEEN 0 AND 3600000000
    )"""
_VALID_POSITIONS_CTES = (
    f"{_ON_TIME_CTE}, usable AS (SELECT * FROM {placed('timely')} WHERE x IS NOT NULL)"
)

STREAM_CSV_INGEST = f"WITH {FEED_CTES} SELECT * EXCLUDE (row_id) FROM loaded"

STREAM_DEDUP_REPORTS = f"""
    WITH {_ON_TIME_CTE}
    SELECT shipid, t, report_id, if(isnan(lon), NULL, lon) AS lon, if(isnan(lat), NULL, lat) AS lat,
        count(*) OVER (PARTITION BY shipid, t) AS n_copies
    FROM timely QUALIFY report_id = min(report_id) OVER (PARTITION BY shipid, t)"""

STREAM_CLEAN_TRACKS = f"""
    WITH {_ON_TIME_CTE}, {build_cleaned_ctes("timely")}
    SELECT report_id, shipid, t, x, y, dt, dist_m, speed, leg_seq FROM cleaned"""

STREAM_LEG_SESSIONS = f"""
    WITH {_VALID_POSITIONS_CTES}
    SELECT shipid, min(t) AS start_t, max(t) AS end_t, count(*) AS n_reports
    FROM {add_steps_sql("usable")} GROUP BY shipid, leg_seq"""

STREAM_LATEST_POSITIONS = f"""
    SELECT shipid, report_id, t, lon, lat, nav_status,
        count(*) OVER (PARTITION BY shipid) AS n_reports
    FROM position_reports WHERE shipid IS NOT NULL AND t IS NOT NULL AND {IS_VALID_POSITION}
    QUALIFY row_number() OVER (PARTITION BY shipid ORDER BY t DESC, report_id) = 1"""

STREAM_FEED_HEALTH = f"""
    SELECT station_id, make_timestamp((floor(epoch(received_at) / 900)::BIGINT - back) * 900000000)
            AS window_start,
        count(*) AS n_reports, count(*) FILTER (shipid IS NULL OR t IS NULL) AS n_no_id_or_time,
        count(*) FILTER (NOT {IS_VALID_POSITION}) AS n_no_position,
        count(*) FILTER (epoch_us(received_at) - t * 1000000 > 3600000000) AS n_late
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM position_reports WHERE station_id IS NOT NULL)
    GROUP BY ALL"""

STREAM_ZONE_OCCUPANCY = f"""
    WITH {_VALID_POSITIONS_CTES}
    SELECT zone_id, floor(t / 3600)::BIGINT * 3600 AS hour_start, count(*) AS n_reports,
        count(DISTINCT shipid) AS n_vessels
    FROM {join_zones_sql("usable")} GROUP BY ALL"""
