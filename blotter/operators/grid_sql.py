"""SQL (DuckDB dialect) stating what these jobs return: the grid risk queries."""

from blotter.operators.cleaning_sql import GRID_POINTS_SQL


def panel_cte(points: str) -> str:
    """CTE ``panel``: the cell-week risk panel of a points query."""
    return f"""pts AS ({points}),
cells AS (
    SELECT round_even(latitude * 1000, 0) / 1000 + 0.0 AS lat_bin,
        round_even(longitude * 1000, 0) / 1000 + 0.0 AS lon_bin,
        CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS crime_count
    FROM pts WHERE date IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
    GROUP BY ALL
),
lagged AS (
    SELECT *, lag(crime_count, 1, 0) OVER (PARTITION BY lat_bin, lon_bin ORDER BY week) AS previous_week
    FROM cells
),
panel AS (
    SELECT lat_bin, lon_bin, week, crime_count, previous_week,
        (crime_count - previous_week) / (previous_week + 1) * 100.0 AS percent_increase,
        (crime_count - previous_week) / (previous_week + 1) * 100.0 > 100 AS spike,
        crime_count * (1 + (crime_count - previous_week) / (previous_week + 1) * 100.0 / 100.0) AS risk_score
    FROM lagged
)"""


GRID_CELL_RISK_PANEL_SQL = f"""WITH {panel_cte(GRID_POINTS_SQL)}
SELECT * FROM panel"""

TOP_RISK_CELLS_SQL = f"""WITH {panel_cte(GRID_POINTS_SQL)}
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, lat_bin, lon_bin, week) AS INTEGER) AS position,
    lat_bin, lon_bin, week, risk_score
FROM panel WHERE spike ORDER BY position LIMIT 1000"""

CELL_SPIKE_TOTAL_SQL = f"""WITH {panel_cte(GRID_POINTS_SQL)}
SELECT count(DISTINCT (lat_bin, lon_bin)) AS cells, count(*) AS cell_weeks,
    count(*) FILTER (WHERE spike) AS spike_cell_weeks
FROM panel"""
