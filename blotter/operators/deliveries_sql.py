"""SQL (DuckDB dialect) stating what these jobs return: merging delivery files, as batch definitions."""

from blotter.operators.cleaning_sql import (
    CLEAN_CTE,
    RAW_COLUMNS_SQL,
    REASON_SQL,
    _parse,
    clean_select,
    grid_points_select,
    typed_select,
)
from blotter.operators.grid_sql import panel_cte
from blotter.operators.weekly_sql import weekly_report_cte

# occ: copies per (typed row value, delivery file); extract rows have null file.
OCCURRENCES_CTE = f"""both_rows AS (
    {typed_select('crime_reports', 'CAST(NULL AS VARCHAR) AS delivery_file, CAST(NULL AS TIMESTAMP) AS received_at')}
    UNION ALL
    {typed_select('crime_report_updates', 'delivery_file, CAST(received_at AS TIMESTAMP) AS received_at')}
),
occ AS (
    SELECT {RAW_COLUMNS_SQL}, delivery_file, received_at, count(*) AS copies FROM both_rows GROUP BY ALL
)"""

# ingested: the clean table after every delivery, with received_at.
INGESTED_CTE = f"""{OCCURRENCES_CTE},
vals AS (
    SELECT {RAW_COLUMNS_SQL}, max(CASE WHEN delivery_file IS NULL THEN 1 ELSE 0 END) AS in_base,
        min(received_at) AS first_at
    FROM occ GROUP BY ALL
),
passing AS (
    SELECT *, CASE WHEN in_base = 1 THEN NULL ELSE first_at END AS received_at FROM vals
    WHERE {REASON_SQL} IS NULL
),
ingested AS ({clean_select('passing', 'received_at')})"""

INGEST_REPORT_DELIVERIES_SQL = f"""WITH {INGESTED_CTE}
SELECT * FROM ingested"""

STREAMING_WEEKLY_COUNTS_SQL = f"""WITH {INGESTED_CTE}
SELECT week_start, count(*) AS crime_count FROM ingested GROUP BY week_start"""

STREAMING_WEEKLY_REPORT_SQL = f"""WITH {INGESTED_CTE}, {weekly_report_cte('ingested')}
SELECT * FROM report"""

STREAMING_CELL_RISK_SQL = f"""WITH {panel_cte(grid_points_select(
    "(SELECT Dates, Category, X, Y FROM crime_reports UNION ALL SELECT Dates, Category, X, Y FROM crime_report_updates)"))}
SELECT * FROM panel"""

DELIVERY_AUDIT_SQL = f"""WITH {OCCURRENCES_CTE},
marked AS (
    SELECT *,
        max(CASE WHEN delivery_file IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY {RAW_COLUMNS_SQL}) AS in_base,
        min(CASE WHEN delivery_file IS NOT NULL THEN struct_pack(r := received_at, f := delivery_file) END)
            OVER (PARTITION BY {RAW_COLUMNS_SQL}) AS first_copy
    FROM occ
),
per AS (
    SELECT delivery_file, received_at, copies,
        CASE WHEN in_base = 0 AND received_at = first_copy.r AND delivery_file = first_copy.f THEN 1 ELSE 0 END AS fresh,
        {REASON_SQL} AS reason, {_parse('dates')} AS ts
    FROM marked WHERE delivery_file IS NOT NULL
)
SELECT delivery_file, received_at, CAST(sum(copies) AS BIGINT) AS rows,
    CAST(sum(copies - fresh) AS BIGINT) AS repeated_rows,
    CAST(sum(CASE WHEN fresh = 1 AND reason IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS rejected_rows,
    CAST(sum(CASE WHEN fresh = 1 AND reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS new_rows,
    CAST(sum(CASE WHEN fresh = 1 AND reason IS NULL AND ts < received_at - INTERVAL 14 DAY THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
    CAST(sum(CASE WHEN fresh = 1 AND reason IS NULL AND ts > received_at THEN 1 ELSE 0 END) AS BIGINT) AS future_rows
FROM per GROUP BY delivery_file, received_at"""

WEEKLY_COUNT_REVISIONS_SQL = f"""WITH {CLEAN_CTE}, {INGESTED_CTE},
before AS (SELECT week_start, count(*) AS initial_count FROM clean GROUP BY week_start),
after AS (
    SELECT week_start, count(*) AS final_count,
        count(*) FILTER (WHERE received_at IS NOT NULL
                         AND received_at > CAST(week_start + INTERVAL 21 DAY AS TIMESTAMP)) AS late_added
    FROM ingested GROUP BY week_start
)
SELECT coalesce(a.week_start, b.week_start) AS week_start,
    CAST(coalesce(b.initial_count, 0) AS BIGINT) AS initial_count,
    CAST(coalesce(a.final_count, 0) AS BIGINT) AS final_count,
    CAST(coalesce(a.final_count, 0) - coalesce(b.initial_count, 0) AS BIGINT) AS added,
    CAST(coalesce(a.late_added, 0) AS BIGINT) AS late_added
FROM after a FULL JOIN before b ON a.week_start = b.week_start"""
