"""SQL (DuckDB dialect) stating what these jobs return: the breakdown queries."""

from blotter.operators.cleaning_sql import CLEAN_CTE, _WS

WEEKDAYS_CTE = """days(day_index, dayofweek) AS (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'),
    (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday'))"""

FILTER_DOMAINS_SQL = f"""WITH {CLEAN_CTE},
vals AS (
    SELECT DISTINCT 'year' AS domain, CAST(year AS VARCHAR) AS value, year AS number FROM clean
    UNION ALL SELECT DISTINCT 'category', category, NULL FROM clean WHERE category IS NOT NULL
    UNION ALL SELECT DISTINCT 'district', pddistrict, NULL FROM clean WHERE pddistrict IS NOT NULL
)
SELECT domain, value, CAST(row_number() OVER (PARTITION BY domain ORDER BY number, value) AS INTEGER) AS position
FROM vals"""

DATASET_PROFILE_SQL = f"""WITH {CLEAN_CTE}
SELECT count(*) AS rows, min(dates) AS first_time, max(dates) AS last_time,
    count(DISTINCT year) AS years, count(DISTINCT pddistrict) AS districts
FROM clean"""


def top_categories_sql(n: int) -> str:
    return f"""WITH {CLEAN_CTE}
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS position,
        category, count(*) AS crime_count
    FROM clean WHERE category IS NOT NULL GROUP BY category)
WHERE position <= {n}"""


TOP_CATEGORIES_SQL = top_categories_sql(10)

CATEGORY_SHARES_SQL = f"""WITH {CLEAN_CTE},
counts AS (SELECT category, count(*) AS crime_count FROM clean GROUP BY category),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY crime_count DESC, category) AS INTEGER) AS position,
        category, crime_count, crime_count / CAST((SELECT count(*) FROM clean) AS DOUBLE) * 100.0 AS share
    FROM counts WHERE category IS NOT NULL
)
SELECT position, category, crime_count, share, CAST(floor(share) AS INTEGER) AS share_int
FROM ranked WHERE position <= 5"""

WEEKDAY_COUNTS_SQL = f"""WITH {CLEAN_CTE}, {WEEKDAYS_CTE}
SELECT d.day_index, d.dayofweek, CAST(count(c.dayofweek) AS BIGINT) AS crime_count
FROM days d LEFT JOIN clean c ON c.dayofweek = d.dayofweek
GROUP BY d.day_index, d.dayofweek"""

_HOURS = ",\n    ".join(
    f"CASE WHEN count(*) FILTER (WHERE c.hour = {h}) > 0 THEN count(c.category) FILTER (WHERE c.hour = {h}) END AS h{h:02d}"
    for h in range(24))

DAY_HOUR_MATRIX_SQL = f"""WITH {CLEAN_CTE}, {WEEKDAYS_CTE}
SELECT d.day_index, d.dayofweek,
    {_HOURS}
FROM days d LEFT JOIN clean c ON c.dayofweek = d.dayofweek
GROUP BY d.day_index, d.dayofweek"""

YEAR_CATEGORY_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT year, category, count(*) AS crime_count FROM clean WHERE category IS NOT NULL GROUP BY ALL"""

YEARLY_TOP_TREND_SQL = f"""WITH {CLEAN_CTE},
leaders AS (SELECT category FROM clean WHERE category IS NOT NULL GROUP BY category
            ORDER BY count(*) DESC, category LIMIT 5)
SELECT year, category, count(*) AS crime_count FROM clean
WHERE category IN (SELECT category FROM leaders) GROUP BY ALL"""

PEAK_VALUES_SQL = f"""WITH {CLEAN_CTE},
h AS (SELECT hour, count(*) AS n FROM clean GROUP BY hour ORDER BY n DESC, hour LIMIT 1),
d AS (SELECT dayofweek, count(*) AS n FROM clean WHERE dayofweek IS NOT NULL GROUP BY dayofweek ORDER BY n DESC, dayofweek LIMIT 1),
c AS (SELECT category, count(*) AS n FROM clean WHERE category IS NOT NULL GROUP BY category ORDER BY n DESC, category LIMIT 1)
SELECT (SELECT hour FROM h) AS peak_hour, (SELECT n FROM h) AS peak_hour_count,
    (SELECT dayofweek FROM d) AS peak_day, (SELECT n FROM d) AS peak_day_count,
    (SELECT category FROM c) AS top_category, (SELECT n FROM c) AS top_category_count"""

SHORT_LABELS_SQL = f"""WITH {CLEAN_CTE}
SELECT category,
    regexp_replace(split_part(category, '/', 1), '^{_WS}+|{_WS}+$', '', 'g') AS headline,
    substring(category, 1, 22) AS legend_22, substring(category, 1, 20) AS legend_20
FROM (SELECT DISTINCT category FROM clean WHERE category IS NOT NULL)"""

INCIDENT_PREVIEW_SQL = f"""WITH {CLEAN_CTE}
SELECT dates, category, pddistrict, dayofweek, hour, resolution, address FROM clean
ORDER BY dates NULLS FIRST, category NULLS FIRST, pddistrict NULLS FIRST, dayofweek NULLS FIRST,
    hour NULLS FIRST, resolution NULLS FIRST, address NULLS FIRST
LIMIT 500"""
