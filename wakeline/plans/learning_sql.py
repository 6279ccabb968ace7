"""DuckDB reference queries for the model-independent columns of :mod:`wakeline.plans.learning`."""

from wakeline.plans.shared_sql import CLEANED_CTES, LEG_WINDOW, SHIP_TYPES_CTE
from wakeline.plans.traffic_sql import PORT_CALL_CTES

SHIP_TYPE_CLASSIFIER_FACTS = f"""
    WITH {CLEANED_CTES}, {SHIP_TYPES_CTE}
    SELECT DISTINCT shipid, ship_type, shipid % 5 = 0 AS is_test
    FROM cleaned LEFT JOIN ship_types USING (shipid)"""

NAV_STATUS_CLASSIFIER_FACTS = f"""
    WITH {CLEANED_CTES}
    SELECT report_id, shipid, CASE WHEN nav_status IN (0, 1, 5, 7) THEN nav_status END AS label,
        shipid % 5 = 0 AS is_test
    FROM cleaned"""

NEXT_POSITION_FORECAST_FACTS = f"""
    WITH {CLEANED_CTES}
    SELECT report_id, shipid, shipid % 5 = 0 AS is_test, lead(dt) OVER w AS next_dt,
        lead(dx) OVER w AS next_dx, lead(dy) OVER w AS next_dy
    FROM cleaned WINDOW w AS {LEG_WINDOW} QUALIFY NOT is_start AND next_dt IS NOT NULL"""

ARRIVAL_TIME_FORECAST_FACTS = f"""
    WITH {PORT_CALL_CTES}
    SELECT report_id, r.shipid, c.port_id, arrive_t - t AS remaining_s, r.shipid % 5 = 0 AS is_test
    FROM located AS r ASOF JOIN calls AS c ON r.shipid = c.shipid AND t < arrive_t
    WHERE r.port_id IS NULL AND r.leg_seq = c.leg_seq"""

LEG_MOTION_CLUSTERS_FACTS = f"""
    WITH {CLEANED_CTES}
    SELECT shipid, leg_seq, sum(dist_m) / sum(dt) AS mean_speed,
        avg((speed < 0.5)::INTEGER) AS still_share,
        coalesce(sqrt(sum(dx) ** 2 + sum(dy) ** 2) / nullif(sum(dist_m), 0), 0) AS straightness
    FROM cleaned WHERE NOT is_start GROUP BY shipid, leg_seq HAVING count(*) >= 19"""
