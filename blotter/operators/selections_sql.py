"""SQL (DuckDB dialect) stating what these jobs return: the per-selection queries."""

from blotter.operators.cleaning_sql import CLEAN_CTE, _WS
from blotter.operators.districts_sql import district_report_cte
from blotter.operators.weekly_sql import weekly_report_cte


def _keeps(lst: str, col: str) -> str:
    return f"(s.{lst} IS NULL OR len(s.{lst}) = 0 OR coalesce(list_contains(s.{lst}, c.{col}), false))"


# sel: parameters per selection; sc: the clean rows of each selection.
SELECTED_CTE = f"""{CLEAN_CTE},
sel AS (
    SELECT selection_id, years, categories, districts, coalesce(threshold, 2.0) AS threshold,
        clusters_k, top_n
    FROM dashboard_selections
),
sc AS (
    SELECT s.selection_id, s.threshold, s.top_n, c.*
    FROM clean c JOIN sel s
      ON {_keeps('years', 'year')} AND {_keeps('categories', 'category')} AND {_keeps('districts', 'pddistrict')}
)"""

SELECTION_WEEKLY_REPORTS_SQL = f"""WITH {SELECTED_CTE}, {weekly_report_cte('sc', 'selection_id, threshold', 'threshold')}
SELECT selection_id, week_start, crime_count, prev_week, delta, pct_change, z_score, is_spike,
    spike_type, rolling_mean FROM report"""

SELECTION_DISTRICT_REPORTS_SQL = f"""WITH {SELECTED_CTE}, {district_report_cte('sc', 'selection_id')}
SELECT * FROM report"""

SELECTION_TOP_CATEGORIES_SQL = f"""WITH {SELECTED_CTE}
SELECT selection_id, position, category, crime_count FROM (
    SELECT selection_id, top_n, category, count(*) AS crime_count,
        CAST(row_number() OVER (PARTITION BY selection_id ORDER BY count(*) DESC, category) AS INTEGER) AS position
    FROM sc WHERE category IS NOT NULL GROUP BY selection_id, top_n, category)
WHERE position <= top_n"""

_PARTS = f"""{weekly_report_cte('sc', 'selection_id, threshold', 'threshold')},
tot AS (SELECT selection_id, count(*) AS total_crimes FROM sc GROUP BY selection_id),
wk AS (SELECT selection_id, count(*) AS weeks_tracked, count(*) FILTER (WHERE is_spike) AS anomalous_weeks
       FROM report GROUP BY selection_id),
td AS (SELECT selection_id, pddistrict AS top_district FROM sc GROUP BY selection_id, pddistrict
       QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY count(category) DESC, pddistrict) = 1),
ph AS (SELECT selection_id, hour FROM sc GROUP BY selection_id, hour
       QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY count(*) DESC, hour) = 1),
pc AS (SELECT selection_id, category, count(*) AS n FROM sc WHERE category IS NOT NULL GROUP BY selection_id, category
       QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY count(*) DESC, category) = 1),
joined AS (
    SELECT s.selection_id, s.threshold, coalesce(tot.total_crimes, 0) AS total_crimes,
        coalesce(wk.weeks_tracked, 0) AS weeks_tracked, coalesce(wk.anomalous_weeks, 0) AS anomalous_weeks,
        td.top_district, pc.category AS top_category, pc.n AS top_category_count, CAST(ph.hour AS INTEGER) AS peak_hour
    FROM sel s LEFT JOIN tot USING (selection_id) LEFT JOIN wk USING (selection_id)
        LEFT JOIN td USING (selection_id) LEFT JOIN ph USING (selection_id) LEFT JOIN pc USING (selection_id)
)"""

SELECTION_KPI_SUMMARIES_SQL = f"""WITH {SELECTED_CTE}, {_PARTS}
SELECT selection_id, total_crimes, weeks_tracked, anomalous_weeks, top_district,
    regexp_replace(split_part(top_category, '/', 1), '^{_WS}+|{_WS}+$', '', 'g') AS top_category_label,
    peak_hour, lpad(CAST(peak_hour AS VARCHAR), 2, '0') || ':00' AS peak_hour_label
FROM joined"""

SELECTION_RECOMMENDATIONS_SQL = f"""WITH {SELECTED_CTE}, {_PARTS}
SELECT selection_id, 'deploy' AS topic, top_district AS subject,
    lpad(CAST(peak_hour AS VARCHAR), 2, '0') || ':00-' || lpad(CAST((peak_hour + 2) % 24 AS VARCHAR), 2, '0') || ':00' AS detail,
    CAST(NULL AS BIGINT) AS value
FROM joined
UNION ALL
SELECT selection_id, 'monitor', CASE WHEN total_crimes > 0 THEN printf('%.1f', threshold) END, NULL,
    anomalous_weeks FROM joined
UNION ALL
SELECT selection_id, 'focus', top_category, NULL, top_category_count FROM joined"""
