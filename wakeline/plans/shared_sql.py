"""Shared SQL fragments for the DuckDB reference queries used to validate the jobs.

The SQL implements the definitions directly, with one window per vessel and one recursive step per
speed filter iteration. It shares no code with the jobs and is not intended for large datasets.
"""

TRACK_WINDOW = "(PARTITION BY shipid ORDER BY t, report_id)"
LEG_WINDOW = "(PARTITION BY shipid, leg_seq ORDER BY t, report_id)"
ROLLING_WINDOW = "(PARTITION BY shipid, leg_seq ORDER BY t, report_id ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING)"
CSV_NULL_VALUES = (
    "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', '#N/A', '<NA>')"
)
IS_VALID_POSITION = "coalesce(isfinite(lon) AND abs(lat) < 90, false)"
WRAPPED_LON = (
    "CASE WHEN abs(lon) > 180 THEN lon - 360 * floor((lon + 180) / 360) ELSE lon END"
)
MERCATOR_X = f"CASE WHEN {IS_VALID_POSITION} THEN 6378137 * radians({WRAPPED_LON}) END"
MERCATOR_Y = f"CASE WHEN {IS_VALID_POSITION} THEN 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) END"


def metres(lon1: str, lat1: str, lon2: str = "lon", lat2: str = "lat") -> str:
    """Return SQL for the great-circle distance in metres between two positions."""
    return f"""CASE WHEN {lon1} + {lat1} + {lon2} + {lat2} IS NOT NULL THEN
        2 * 6371008.8::DOUBLE * asin(sqrt(least(1,
            sin(radians({lat2} - {lat1}) / 2) ** 2
            + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2
        ))) END"""


def utc_date_sql(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + floor({epoch_seconds} / 86400)::INTEGER)"


def placed(source: str = "position_reports") -> str:
    """Return SQL for projected reports with a vessel ID and time. ``given_lon`` is not wrapped."""
    return f"""(
        SELECT * REPLACE (
            CASE WHEN {IS_VALID_POSITION} THEN {WRAPPED_LON} END AS lon, CASE WHEN {IS_VALID_POSITION} THEN lat END AS lat
        ), lon AS given_lon, {MERCATOR_X} AS x, {MERCATOR_Y} AS y
        FROM {source} WHERE shipid IS NOT NULL AND t IS NOT NULL
    )"""


def add_steps_sql(source: str, leg_gap: str = "1800") -> str:
    """Return SQL that adds step metrics, legs, leg numbers and track row counts to ``source``."""
    return f"""(
        WITH lagged AS (
            SELECT *, (t - lag(t) OVER w)::DOUBLE AS dt,
                x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy,
                lag(lon) OVER w AS prev_lon, lag(lat) OVER w AS prev_lat
            FROM {source} WINDOW w AS {TRACK_WINDOW}
        ), measured AS (
            SELECT *, sqrt(dx * dx + dy * dy) AS dist_m, dist_m / nullif(dt, 0) AS speed,
                {metres("prev_lon", "prev_lat")} AS true_m,
                coalesce(dt > {leg_gap}, true) AS is_start,
                count(CASE WHEN dt > {leg_gap} THEN 1 END) OVER {TRACK_WINDOW} AS leg_seq,
                count(*) OVER (PARTITION BY shipid) AS track_rows
            FROM lagged
        ), started AS (
            SELECT *, first_value(t) OVER w AS leg_t, first_value(report_id) OVER w AS leg_report
            FROM measured WINDOW w AS {LEG_WINDOW}
        )
        SELECT *, dense_rank() OVER (ORDER BY leg_t, leg_report) - 1 AS leg_num FROM started
    )"""


def speed_outliers_sql(
    source: str, predicate: str = "> 25", leg_gap: str = "1800", on_sphere: bool = False
) -> str:
    """Return SQL for the points iteratively dropped because their speed matches ``predicate``."""
    planar_distance = "sqrt((x - (before).x) ** 2 + (y - (before).y) ** 2)"
    distance = metres("(before).lon", "(before).lat") if on_sphere else planar_distance

    def build_iteration_sql(input_sql: str) -> str:
        return f"""
            SELECT * EXCLUDE (before), (before).id AS against_id,
                {distance} / (t - (before).t)::DOUBLE AS drop_speed,
                coalesce(t - (before).t <= {leg_gap} AND drop_speed {predicate}, false) AS goes
            FROM (
                SELECT *, lag(struct_pack(id := report_id, t, x, y, lon,
                    lat)) OVER {TRACK_WINDOW} AS before
                FROM ({input_sql})
            )"""

    remaining_points_sql = """
        SELECT * EXCLUDE (against_id, drop_speed, goes) REPLACE (drop_round + 1 AS drop_round)
        FROM filtering QUALIFY NOT goes AND bool_or(goes) OVER (PARTITION BY shipid)"""
    return f"""(
        WITH RECURSIVE filtering AS (
            {build_iteration_sql(f"SELECT *, 1 AS drop_round FROM {source}")}
            UNION ALL {build_iteration_sql(remaining_points_sql)}
        )
        SELECT * FROM filtering WHERE goes
    )"""


def anti_join_sql(source: str, excluded: str) -> str:
    """Return SQL that anti-joins ``source`` with ``excluded`` on ``shipid`` and ``report_id``."""
    return f"(SELECT * FROM {source} AS kept ANTI JOIN {excluded} AS gone USING (shipid, report_id))"


def build_points_ctes(source: str = "position_reports") -> str:
    """Build the CTEs ``placed`` (projected), ``firsts`` (deduplicated) and ``points`` (valid)."""
    return f"""
        placed AS {placed(source)},
        firsts AS (
            SELECT * FROM placed
            QUALIFY row_number() OVER (PARTITION BY shipid, t ORDER BY report_id) = 1
        ),
        points AS (SELECT * FROM firsts WHERE x IS NOT NULL)"""


def build_cleaned_ctes(source: str = "position_reports") -> str:
    """Build the CTEs from :func:`build_points_ctes`, plus ``too_fast`` and ``cleaned``."""
    return f"""{build_points_ctes(source)},
        too_fast AS {speed_outliers_sql("points")},
        cleaned AS (SELECT * FROM {add_steps_sql(anti_join_sql("points", "too_fast"))} WHERE track_rows > 20)"""


POINTS_CTES = build_points_ctes()
CLEANED_CTES = build_cleaned_ctes()

REJECTION_REASON_CTES = f"""{CLEANED_CTES},
    verdicts AS (
        SELECT report_id, shipid, t, CASE
            WHEN shipid IS NULL OR t IS NULL THEN 'no_id_or_time'
            WHEN report_id NOT IN (SELECT report_id FROM firsts) THEN 'duplicate'
            WHEN NOT {IS_VALID_POSITION} THEN 'no_position'
            WHEN report_id IN (SELECT report_id FROM too_fast) THEN 'too_fast'
            WHEN report_id NOT IN (SELECT report_id FROM cleaned) THEN 'short_track'
        END AS reason
        FROM position_reports
    )"""

SHIP_TYPES_CTE = """
    ship_types AS (
        SELECT shipid, arg_max(lower(trim(ship_type, ' ')), detail_id) AS ship_type
        FROM vessel_details WHERE trim(ship_type, ' ') <> '' GROUP BY shipid
    )"""

DEFAULT_EPOCH_MICROS_EXPR = r"""CASE
    WHEN regexp_matches(text, '[T ](2[4-9]|[3-9]\d):|:[6-9]\d') THEN NULL
    WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?Z?)?')
        THEN epoch_us(try_cast(rtrim(text, 'Z') AS TIMESTAMP))
    WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?[+-]\d\d:\d\d')
        THEN epoch_us(try_cast(text AS TIMESTAMPTZ))
    WHEN regexp_full_match(text, '\d\d/\d\d/\d{4} \d\d:\d\d(:\d\d)?')
        THEN epoch_us(try_strptime(text, [
            '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M'
        ]))
    WHEN regexp_full_match(text, '\d\d [A-Za-z]{3} \d{4} \d\d:\d\d:\d\d')
        THEN epoch_us(try_strptime(text, '%d %b %Y %H:%M:%S'))
END"""

HASHED_TIMES_CTE = f"""
    hashed_times AS (
        SELECT *, {DEFAULT_EPOCH_MICROS_EXPR} AS micros
        FROM (SELECT *, trim(time_text, ' ') AS text FROM hashed_reports)
    )"""

RECORDS_CTE = f"""
    records AS (
        SELECT *, row_number() OVER (ORDER BY record_no) - 1 AS report_id, [
            CASE WHEN text NOT IN {CSV_NULL_VALUES} THEN text END
            FOR text IN [
                CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(',' || raw_record, ',("(?:[^"]|"")*"|[^,]*)', 1)
            ]
        ] AS fields
        FROM archive_records WHERE trim(raw_record, ' ') <> ''
    )"""


def _parse_coordinate_sql(role_index: int) -> str:
    return rf"""CASE
        WHEN regexp_full_match(fields[roles[{role_index}]], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(fields[roles[{role_index}]] AS DOUBLE))
        THEN try_cast(fields[roles[{role_index}]] AS DOUBLE) END"""


FEED_CTES = rf"""
    split_lines AS (
        SELECT *, [
            trim(CASE WHEN field LIKE '"%"'
                THEN replace(field[2:-2], '""', '"') ELSE field END, ' ')
            FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS fields
        FROM feed_lines
    ),
    headers AS (
        SELECT file_name, fields AS names, [list_position(fields, name) FOR name IN CASE
            WHEN fields @> ['shipid', 't', 'lon', 'lat'] THEN ['shipid', 't', 'lon', 'lat']
            WHEN fields @> ['VESSEL_HASH', 'TIMESTAMP', 'LON', 'LAT']
                THEN ['VESSEL_HASH', 'TIMESTAMP', 'LON', 'LAT']
        END] AS roles
        FROM split_lines WHERE line_no = 0
    ),
    data_lines AS (
        SELECT *, fields[roles[1]] AS id, fields[roles[2]] AS clock,
            CASE
                WHEN regexp_full_match(clock, '[+-]?\d+') THEN try_cast(clock AS BIGINT)
                WHEN regexp_full_match(clock, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN epoch(try_strptime(clock, '%Y-%m-%d %H:%M:%S'))::BIGINT
            END AS t,
            {_parse_coordinate_sql(3)} AS lon,
            {_parse_coordinate_sql(4)} AS lat,
            CASE
                WHEN roles IS NULL THEN 'unknown_layout'
                WHEN len(fields) <> len(names) THEN 'field_count'
                WHEN id = '' THEN 'no_id'
                WHEN t IS NULL THEN 'bad_time'
            END AS reason
        FROM split_lines LEFT JOIN headers USING (file_name)
        WHERE line_no > 0 AND raw_line <> ''
    ),
    numbered_lines AS (
        SELECT *, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id
        FROM data_lines WHERE roles IS NOT NULL
    ),
    loaded AS (
        SELECT row_id, file_name, id, t, lon, lat, {MERCATOR_X} AS x, {MERCATOR_Y} AS y
        FROM numbered_lines WHERE reason IS NULL
    )"""


def join_zones_sql(source: str) -> str:
    """Return SQL for a point-in-polygon join: one row per ``source`` row and containing zone."""
    return f"""(
        WITH rings AS (
            SELECT zone_id, [c FOR c IN ring IF c.lon IS NOT NULL AND c.lat IS NOT NULL] AS ring
            FROM sea_zones
        ), edges AS (
            SELECT zone_id, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
            FROM (
                SELECT zone_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
                FROM rings WHERE len(ring) >= 3
            )
        ), hits AS (
            SELECT report_id, zone_id
            FROM {source} JOIN edges ON lat >= least(y1, y2) AND lat <= greatest(y1, y2)
            GROUP BY ALL
            HAVING count_if((y1 > lat) <> (y2 > lat)
                AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
                OR bool_or(
                    (x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
                    AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)
                )
        )
        SELECT * EXCLUDE (ring)
        FROM {source} JOIN hits USING (report_id) JOIN sea_zones USING (zone_id)
    )"""
