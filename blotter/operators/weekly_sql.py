"""SQL (DuckDB dialect) stating what these jobs return: the weekly anomaly queries."""

from blotter.operators.cleaning_sql import CLEAN_CTE


def weekly_report_cte(source: str, keys: str = "", threshold: str = "2.0") -> str:
    """CTEs ``counts`` and ``report`` over ``source``, one series per ``keys``."""
    part = f"PARTITION BY {keys}" if keys else ""
    k = f"{keys}, " if keys else ""
    order = f"({part} ORDER BY week_start)"
    frame = f"({part} ORDER BY week_start ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)"
    return f"""counts AS (
    SELECT {k}week_start, count(*) AS crime_count FROM {source} GROUP BY ALL
),
scored AS (
    SELECT {k}week_start, crime_count,
        lag(crime_count) OVER {order} AS prev_week,
        count(*) OVER ({part}) AS n_all,
        sum(CAST(crime_count AS HUGEINT)) OVER ({part}) AS s,
        sum(CAST(crime_count AS HUGEINT) * crime_count) OVER ({part}) AS q,
        CASE WHEN count(*) OVER {frame} = 4 THEN avg(crime_count) OVER {frame} END AS rolling_mean
    FROM counts
),
zed AS (
    SELECT *, crime_count - prev_week AS delta,
        round_even((crime_count - prev_week) / prev_week * 100.0 * 100, 0) / 100 + 0.0 AS pct_change,
        CASE WHEN n_all * q - s * s > 0
             THEN CAST(n_all * crime_count - s AS DOUBLE) / sqrt(CAST(n_all * q - s * s AS DOUBLE)) END AS z_score
    FROM scored
),
report AS (
    SELECT {k}week_start, crime_count, prev_week, delta, pct_change, z_score,
        coalesce(abs(z_score) > {threshold}, false) AS is_spike,
        CASE WHEN z_score > {threshold} THEN 'HIGH' WHEN z_score < -{threshold} THEN 'LOW' ELSE 'NORMAL' END AS spike_type,
        rolling_mean
    FROM zed
)"""


WEEKLY_ANOMALY_REPORT_SQL = f"""WITH {CLEAN_CTE}, {weekly_report_cte('clean')}
SELECT * FROM report"""

DISTRICT_WEEKLY_ANOMALIES_SQL = f"""WITH {CLEAN_CTE}, {weekly_report_cte('clean', 'pddistrict')}
SELECT * FROM report"""

CATEGORY_WEEKLY_ANOMALIES_SQL = f"""WITH {CLEAN_CTE}, named AS (SELECT * FROM clean WHERE category IS NOT NULL),
{weekly_report_cte('named', 'category')}
SELECT * FROM report"""

WEEKLY_SPIKE_TABLE_SQL = f"""WITH {CLEAN_CTE}, {weekly_report_cte('clean')}
SELECT CAST(row_number() OVER (ORDER BY abs(z_score) DESC, week_start) AS INTEGER) AS position,
    week_start, crime_count, prev_week, pct_change, z_score, spike_type
FROM report WHERE is_spike"""

WORST_SPIKE_WEEK_SQL = f"""WITH {CLEAN_CTE}, {weekly_report_cte('clean')}
SELECT week_start, crime_count, prev_week, pct_change, z_score FROM report
WHERE spike_type = 'HIGH' AND pct_change IS NOT NULL
ORDER BY pct_change DESC, week_start LIMIT 1"""

SPIKES_BY_DIRECTION_SQL = f"""WITH {CLEAN_CTE}, {weekly_report_cte('clean')}
SELECT * FROM report WHERE spike_type = 'HIGH'"""

WEEKLY_SUMMARY_SQL = f"""WITH {CLEAN_CTE}, {weekly_report_cte('clean')}
SELECT count(*) AS weeks, avg(crime_count) AS mean_count, max(crime_count) AS max_count,
    count(*) FILTER (WHERE is_spike) AS anomalous_weeks,
    count(*) FILTER (WHERE spike_type = 'HIGH') AS high_weeks,
    count(*) FILTER (WHERE spike_type = 'LOW') AS low_weeks
FROM report"""

WEEKLY_CHANGE_DIRECTION_SQL = f"""WITH {CLEAN_CTE}, {weekly_report_cte('clean')}
SELECT week_start, crime_count, coalesce(pct_change, 0.0) AS change, coalesce(pct_change, 0.0) > 0 AS rising
FROM report"""

ISO_WEEK_LABELS_SQL = f"""WITH {CLEAN_CTE}
SELECT week_start, 'W' || lpad(CAST(weekofyear(week_start) AS VARCHAR), 2, '0') || '-' || CAST(isoyear(week_start) AS VARCHAR) AS week_label,
    count(*) AS crime_count
FROM clean GROUP BY week_start"""

EXPORT_WEEKLY_CSV_SQL = f"""WITH {CLEAN_CTE}, {weekly_report_cte('clean')}
SELECT week_start, crime_count, prev_week, delta, pct_change, z_score, is_spike, spike_type FROM report"""
