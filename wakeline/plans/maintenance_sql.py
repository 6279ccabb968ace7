"""DuckDB reference queries for :mod:`wakeline.plans.maintenance`."""

from wakeline.plans.shared_sql import utc_date_sql, build_cleaned_ctes

_UPSERT_CTES = """
    deciding AS (
        SELECT * FROM report_updates
        QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY update_id DESC) = 1
    ),
    updated AS (
        SELECT report_id, shipid, t, lon, lat, update_id FROM deciding WHERE NOT withdrawn
        UNION ALL
        SELECT report_id, shipid, t, lon, lat, NULL
        FROM position_reports ANTI JOIN deciding USING (report_id)
    )"""

UPSERT_REPORT_UPDATES = f"""
    WITH {_UPSERT_CTES}
    SELECT * REPLACE (if(isnan(lon), NULL, lon) AS lon, if(isnan(lat), NULL, lat) AS lat)
    FROM updated"""

REFRESH_CLEAN_TRACKS = f"""
    WITH {_UPSERT_CTES}, {build_cleaned_ctes("updated")},
    touched AS (
        SELECT shipid FROM deciding WHERE NOT withdrawn
        UNION SELECT shipid FROM position_reports SEMI JOIN deciding USING (report_id)
    )
    SELECT report_id, shipid, t, x, y, dt, dist_m, speed, leg_seq,
        coalesce(shipid IN (SELECT shipid FROM touched), false) AS refreshed
    FROM cleaned"""

CLEAN_DAILY_DELIVERIES = f"""
    WITH deliveries AS (
        SELECT report_id, shipid AS vessel, {utc_date_sql("epoch(received_at)")} AS delivery_day,
            delivery_day || '/' || shipid AS shipid, t, lon, lat
        FROM position_reports
    ),
    {build_cleaned_ctes("deliveries")}
    SELECT report_id, delivery_day, vessel AS shipid, t, dt, speed, leg_seq FROM cleaned"""
