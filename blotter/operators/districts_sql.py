"""SQL (DuckDB dialect) stating what these jobs return: the district and crime-web queries."""

from blotter.operators.cleaning_sql import CLEAN_CTE


def district_report_cte(source: str, keys: str = "") -> str:
    """CTEs ``stats`` and ``districts`` over ``source``, one ranking per ``keys``."""
    part = f"PARTITION BY {keys}" if keys else ""
    k = f"{keys}, " if keys else ""
    return f"""stats AS (
    SELECT {k}pddistrict, count(category) AS total, count(DISTINCT category) AS types,
        avg(y) AS lat, avg(x) AS lon
    FROM {source} GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER ({part} ORDER BY total DESC, pddistrict) AS INTEGER) AS rank,
        count(*) OVER ({part}) AS n_all,
        sum(CAST(total AS HUGEINT)) OVER ({part}) AS s,
        sum(CAST(total AS HUGEINT) * total) OVER ({part}) AS q,
        min(total) OVER ({part}) AS lo, max(total) OVER ({part}) AS hi
    FROM stats
),
districts AS (
    SELECT {k}pddistrict, total, types, lat, lon, rank,
        CASE WHEN s > 0 THEN round_even(total / CAST(s AS DOUBLE) * 100.0 * 100, 0) / 100 + 0.0 END AS pct,
        CASE WHEN n_all * q - s * s > 0
             THEN CAST(n_all * total - s AS DOUBLE) / sqrt(CAST(n_all * q - s * s AS DOUBLE)) END AS z_score,
        8.0 + (total - lo) / greatest(hi - lo, 1) * 32.0 AS radius,
        1.0 - (rank - 1) / greatest(n_all - 1, 1) AS ratio
    FROM ranked
),
report AS (
    SELECT {k}pddistrict, total, types, lat, lon, rank, pct, z_score,
        coalesce(z_score > 0.5, false) AS is_hotspot, radius, ratio,
        printf('#%02x%02x40', CAST(floor(255 * ratio) AS INTEGER), CAST(floor(255 * (1 - ratio)) AS INTEGER)) AS colour,
        CASE WHEN rank <= 3 THEN 1 WHEN rank <= 7 THEN 2 ELSE 3 END AS tier
    FROM districts
)"""


DISTRICT_RANKING_REPORT_SQL = f"""WITH {CLEAN_CTE}, {district_report_cte('clean')}
SELECT * FROM report"""

DISTRICT_RANK_AVERAGE_SQL = f"""WITH {CLEAN_CTE},
stats AS (SELECT pddistrict, count(category) AS total FROM clean GROUP BY pddistrict)
SELECT pddistrict, total,
    CAST(floor(rank() OVER (ORDER BY total DESC) + (count(*) OVER (PARTITION BY total) - 1) / 2) AS INTEGER) AS rank_avg
FROM stats"""

TOP_DISTRICTS_SQL = f"""WITH {CLEAN_CTE}, {district_report_cte('clean')}
SELECT pddistrict, rank, total, pct, types FROM report WHERE rank <= 5"""

YEARLY_DISTRICT_REPORTS_SQL = f"""WITH {CLEAN_CTE},
stats AS (SELECT year, pddistrict, count(category) AS total, count(DISTINCT category) AS types
          FROM clean GROUP BY year, pddistrict)
SELECT year, pddistrict, total, types,
    CAST(row_number() OVER (PARTITION BY year ORDER BY total DESC, pddistrict) AS INTEGER) AS rank,
    CASE WHEN sum(total) OVER (PARTITION BY year) > 0
         THEN round_even(total / CAST(sum(total) OVER (PARTITION BY year) AS DOUBLE) * 100.0 * 100, 0) / 100 + 0.0 END AS pct
FROM stats"""

EXPORT_DISTRICT_CSV_SQL = f"""WITH {CLEAN_CTE}, {district_report_cte('clean')}
SELECT pddistrict, total, types, lat, lon, rank, pct FROM report"""

WEB_CTE = """dcc AS (
    SELECT pddistrict, category, count(*) AS rows FROM clean WHERE category IS NOT NULL GROUP BY ALL
),
dominant AS (
    SELECT pddistrict, category, rows AS category_count FROM (
        SELECT *, row_number() OVER (PARTITION BY pddistrict ORDER BY rows DESC, category) AS rn FROM dcc)
    WHERE rn = 1
),
webs AS (
    SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY districts DESC, category) AS INTEGER) AS position, category, districts
        FROM (SELECT category, count(*) AS districts FROM dominant GROUP BY category))
    WHERE position <= 5
),
nodes AS (
    SELECT d.pddistrict, d.category, r.lat, r.lon FROM dominant d
    JOIN report r USING (pddistrict)
    WHERE d.category IN (SELECT category FROM webs)
)"""

DISTRICT_CATEGORY_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT pddistrict, category, count(*) AS rows FROM clean WHERE category IS NOT NULL GROUP BY ALL"""

DOMINANT_CATEGORIES_SQL = f"""WITH {CLEAN_CTE}, {district_report_cte('clean')}, {WEB_CTE}
SELECT * FROM dominant"""

WEB_CATEGORIES_SQL = f"""WITH {CLEAN_CTE}, {district_report_cte('clean')}, {WEB_CTE}
SELECT * FROM webs"""

CRIME_WEB_NODES_SQL = f"""WITH {CLEAN_CTE}, {district_report_cte('clean')}, {WEB_CTE}
SELECT * FROM nodes"""

CRIME_WEB_EDGES_SQL = f"""WITH {CLEAN_CTE}, {district_report_cte('clean')}, {WEB_CTE}
SELECT a.category, a.pddistrict AS district_a, b.pddistrict AS district_b,
    a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b
FROM nodes a JOIN nodes b ON a.category = b.category AND a.pddistrict < b.pddistrict"""
