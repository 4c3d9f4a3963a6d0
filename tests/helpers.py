"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("crime_reports", "crime_report_updates", "dashboard_selections")


def canonical(df: pd.DataFrame, digits: int = 9) -> list[tuple]:
    """Rows as sorted tuples; floats to ``digits`` significant digits, missing values as None."""
    rows = []
    for rec in df.itertuples(index=False):
        out = []
        for v in rec:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif isinstance(v, float):
                out.append(float(f"{v:.{digits}g}"))
            elif hasattr(v, "isoformat"):
                out.append(str(pd.Timestamp(v)))
            else:
                out.append(v.item() if hasattr(v, "item") else v)
        rows.append(tuple(out))
    return sorted(rows, key=repr)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the test tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same(spark_frame, sql: str, con: duckdb.DuckDBPyConnection) -> None:
    """The Spark result equals the SQL result as a multiset of rows, with the same columns."""
    got = spark_frame.toPandas()
    ref = con.execute(sql).df()
    assert list(got.columns) == list(ref.columns)
    a, b = canonical(got), canonical(ref)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    assert a == b, [r for r in a if r not in set(b)][:3]
