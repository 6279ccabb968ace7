"""DuckDB SQL reference queries for the jobs in :mod:`wakeline.plans.files`."""

from wakeline.plans.shared_sql import DEFAULT_EPOCH_MICROS_EXPR, FEED_CTES, RECORDS_CTE

LOAD_POSITIONS = f"WITH {FEED_CTES} SELECT * FROM loaded"

MERGE_FEED_LAYOUTS = f"""
    WITH {FEED_CTES}
    SELECT row_id, file_name, id, t, lon, lat, found[1] AS sog, found[2] AS cog,
        found[3] AS nav_status, found[4] AS destination, found[5] AS remark, found[6] AS knots
    FROM (
        SELECT *, [
            CASE WHEN text NOT IN ('', 'NA', 'NaN', 'null', 'n/a') THEN text END
            FOR text IN [
                fields[list_position(names, name)]
                FOR name IN ['sog', 'cog', 'nav_status', 'destination', 'REMARK', 'KNOTS']
            ]
        ] AS found
        FROM numbered_lines WHERE reason IS NULL
    )"""

ROW_IDENTITY = (
    f"WITH {FEED_CTES} SELECT row_id, file_name, raw_line FROM numbered_lines"
)

QUARANTINE_FEED_LINES = f"""
    WITH {FEED_CTES}
    SELECT file_name, line_no, reason, raw_line FROM data_lines WHERE reason IS NOT NULL"""

INFER_FEED_SCHEMA = rf"""
    WITH {FEED_CTES},
    named AS (
        SELECT file_name, unnest(range(len(names)))::INTEGER AS column_no,
            unnest(names) AS column_name
        FROM headers
    ),
    cells AS (
        SELECT *, text IN ('', 'NA', 'NaN', 'null', 'n/a') AS missing
        FROM (
            SELECT file_name, unnest(range(len(fields))) AS column_no, unnest(fields) AS text
            FROM data_lines WHERE len(fields) = len(names)
        )
    )
    SELECT file_name, named.column_no, column_name,
        CASE
            WHEN count(*) FILTER (NOT missing) = 0 THEN NULL
            WHEN bool_and(missing OR regexp_full_match(text, '[+-]?\d+')
                AND try_cast(text AS BIGINT) IS NOT NULL)
                THEN 'bigint'
            WHEN bool_and(missing OR regexp_full_match(text,
                '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            ELSE 'string'
        END AS inferred_type,
        count(*) FILTER (NOT missing) AS n_values, count(*) FILTER (missing) AS n_missing
    FROM named LEFT JOIN cells USING (file_name, column_no) GROUP BY ALL"""

EXPORT_REPORTS_CSV = """
    SELECT report_id, row_number() OVER (ORDER BY t NULLS LAST, report_id) - 1 AS place, shipid, t,
        if(isnan(lon), NULL, lon) AS lon, if(isnan(lat), NULL, lat) AS lat,
        if(isnan(sog), NULL, sog) AS sog, if(isnan(cog), NULL, cog) AS cog, nav_status,
        nullif(destination, '') AS destination, station_id, received_at
    FROM position_reports"""

SCAN_ARCHIVE_FILE = f"""
    WITH {RECORDS_CTE}
    SELECT report_id AS row_id, fields[1]::BIGINT AS source_index, trim(fields[2], ' ') AS shipid,
        trim(fields[3], ' ') AS t, try_cast(fields[4] AS DOUBLE) AS lon,
        try_cast(fields[5] AS DOUBLE) AS lat, fields[6]::DOUBLE AS sog,
        fields[7]::INTEGER AS nav_status, fields[8] AS destination
    FROM records"""


def _parse_timestamp_sql(regex: str, time_format: str) -> str:
    return f"""CASE WHEN regexp_full_match(text, '{regex}')
        THEN epoch_us(try_strptime(text, '{time_format}')) END"""


_SHORT_DATE = r"\d\d?/\d\d?/\d{4}"
_MINUTE = r"([01]?\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PARSE_EXPRS = ", ".join(
    (
        r"if(regexp_full_match(text, '[+-]?\d+'), try_cast(text AS BIGINT), NULL) * 1e6::HUGEINT",
        _parse_timestamp_sql(rf"{_SHORT_DATE} {_MINUTE}:[0-5]\d", "%d/%m/%Y %H:%M:%S"),
        _parse_timestamp_sql(rf"{_SHORT_DATE} {_MINUTE}:[0-5]\d", "%m/%d/%Y %H:%M:%S"),
        _parse_timestamp_sql(f"{_SHORT_DATE} {_MINUTE}", "%d/%m/%Y %H:%M"),
        _parse_timestamp_sql(
            r"\d{4}/\d\d/\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "%Y/%m/%d %H:%M:%S"
        ),
        DEFAULT_EPOCH_MICROS_EXPR,
    )
)

READ_FEED_TIMES = f"""
    WITH {RECORDS_CTE},
    texts AS (
        SELECT 'hashed' AS feed, row_id, trim(time_text, ' ') AS text FROM hashed_reports
        UNION ALL SELECT 'archive', report_id, trim(fields[3], ' ') FROM records
    ),
    tried AS (
        SELECT *, [micros FOR micros IN readings IF micros IS NOT NULL] AS found
        FROM (SELECT *, [{_TIMESTAMP_PARSE_EXPRS}] AS readings FROM texts)
    )
    SELECT feed, row_id,
        CASE WHEN coalesce(text, '') = '' THEN 'missing' WHEN len(found) = 0 THEN 'unreadable'
            ELSE [
                'epoch', 'd/M/yyyy H:mm:ss', 'M/d/yyyy H:mm:ss', 'd/M/yyyy H:mm',
                'yyyy/MM/dd HH:mm:ss', 'default'
            ][list_position(readings, found[1])]
        END AS time_form,
        (found[1]::DECIMAL(25, 0) * 0.000001)::DECIMAL(25, 6) AS t,
        len(list_distinct(found)) > 1 AS is_ambiguous
    FROM tried"""

AUDIT_TIME_FORMATS = f"""
    SELECT feed, time_form, count(*) AS n_values, count_if(is_ambiguous)::BIGINT AS n_ambiguous,
        floor(min(t))::BIGINT AS min_t, floor(max(t))::BIGINT AS max_t
    FROM ({READ_FEED_TIMES}) GROUP BY ALL"""
