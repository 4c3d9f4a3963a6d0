"""SQL (DuckDB dialect) stating what these jobs return: the headline, insight and recommendation rows."""

from blotter.operators.cleaning_sql import CLEAN_CTE, _WS
from blotter.operators.weekly_sql import weekly_report_cte

_PEAKS = """ph AS (SELECT hour, count(*) AS n FROM clean GROUP BY hour ORDER BY n DESC, hour LIMIT 1),
pd AS (SELECT dayofweek, count(*) AS n FROM clean WHERE dayofweek IS NOT NULL GROUP BY dayofweek ORDER BY n DESC, dayofweek LIMIT 1),
pc AS (SELECT category, count(*) AS n FROM clean WHERE category IS NOT NULL GROUP BY category ORDER BY n DESC, category LIMIT 1),
td AS (SELECT pddistrict, count(category) AS total FROM clean GROUP BY pddistrict ORDER BY total DESC, pddistrict LIMIT 1)"""

KPI_SUMMARY_SQL = f"""WITH {CLEAN_CTE}, {weekly_report_cte('clean')}, {_PEAKS}
SELECT (SELECT count(*) FROM clean) AS total_crimes,
    (SELECT count(*) FROM report) AS weeks_tracked,
    (SELECT count(*) FILTER (WHERE is_spike) FROM report) AS anomalous_weeks,
    (SELECT pddistrict FROM td) AS top_district,
    regexp_replace(split_part((SELECT category FROM pc), '/', 1), '^{_WS}+|{_WS}+$', '', 'g') AS top_category_label,
    CAST((SELECT hour FROM ph) AS INTEGER) AS peak_hour,
    lpad(CAST((SELECT hour FROM ph) AS VARCHAR), 2, '0') || ':00' AS peak_hour_label"""

RECOMMENDATIONS_SQL = f"""WITH {CLEAN_CTE}, {weekly_report_cte('clean')}, {_PEAKS}
SELECT 'deploy' AS topic, (SELECT pddistrict FROM td) AS subject,
    lpad(CAST((SELECT hour FROM ph) AS VARCHAR), 2, '0') || ':00-' ||
    lpad(CAST(((SELECT hour FROM ph) + 2) % 24 AS VARCHAR), 2, '0') || ':00' AS detail,
    CAST(NULL AS BIGINT) AS value
UNION ALL
SELECT 'monitor', CASE WHEN (SELECT count(*) FROM clean) > 0 THEN '2.0' END, NULL,
    (SELECT count(*) FILTER (WHERE is_spike) FROM report)
UNION ALL
SELECT 'focus', (SELECT category FROM pc), NULL, (SELECT n FROM pc)"""

INSIGHT_SUMMARY_SQL = f"""WITH {CLEAN_CTE}, {weekly_report_cte('clean')}, {_PEAKS},
dist AS (
    SELECT pddistrict, count(category) AS total FROM clean GROUP BY pddistrict
),
top_d AS (
    SELECT pddistrict, total,
        CASE WHEN sum(total) OVER () > 0
             THEN round_even(total / CAST(sum(total) OVER () AS DOUBLE) * 100.0 * 100, 0) / 100 + 0.0 END AS pct
    FROM dist QUALIFY row_number() OVER (ORDER BY total DESC, pddistrict) = 1
),
worst AS (
    SELECT week_start, pct_change, z_score FROM report
    WHERE spike_type = 'HIGH' AND pct_change IS NOT NULL ORDER BY pct_change DESC, week_start LIMIT 1
)
SELECT (SELECT count(*) FROM clean) AS rows, (SELECT min(dates) FROM clean) AS first_time,
    (SELECT max(dates) FROM clean) AS last_time, (SELECT count(DISTINCT year) FROM clean) AS years,
    (SELECT count(DISTINCT pddistrict) FROM clean) AS districts,
    (SELECT count(*) FROM report) AS weeks, (SELECT avg(crime_count) FROM report) AS mean_count,
    (SELECT max(crime_count) FROM report) AS max_count,
    (SELECT count(*) FILTER (WHERE is_spike) FROM report) AS anomalous_weeks,
    (SELECT count(*) FILTER (WHERE spike_type = 'HIGH') FROM report) AS high_weeks,
    (SELECT count(*) FILTER (WHERE spike_type = 'LOW') FROM report) AS low_weeks,
    CAST((SELECT hour FROM ph) AS INTEGER) AS peak_hour, (SELECT dayofweek FROM pd) AS peak_day,
    (SELECT pddistrict FROM top_d) AS top_district, (SELECT total FROM top_d) AS top_district_total,
    (SELECT pct FROM top_d) AS top_district_pct,
    (SELECT category FROM pc) AS top_category, (SELECT n FROM pc) AS top_category_count,
    (SELECT n FROM pc) / CAST((SELECT count(*) FROM clean) AS DOUBLE) * 100.0 AS top_category_share,
    (SELECT week_start FROM worst) AS worst_week,
    strftime((SELECT week_start FROM worst), '%d %b %Y') AS worst_week_text,
    (SELECT pct_change FROM worst) AS worst_pct_change, (SELECT z_score FROM worst) AS worst_z_score,
    CAST(NULL AS INTEGER) AS largest_cluster, CAST(NULL AS BIGINT) AS largest_cluster_size"""
