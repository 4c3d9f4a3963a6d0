"""SQL (DuckDB dialect) stating what these jobs return: the coordinate scaling of the hotspot fit."""

from blotter.operators.cleaning_sql import CLEAN_CTE

STANDARDIZE_COORDS_SQL = f"""WITH {CLEAN_CTE}
SELECT count(*) AS points, avg(x) AS x_mean, stddev_pop(x) AS x_sd, avg(y) AS y_mean, stddev_pop(y) AS y_sd
FROM clean"""
