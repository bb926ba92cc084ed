"""Order-insensitive comparison of two result tables, with a tolerance for floats."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["flight_records", "csv_lines", "airlines", "airports", "planned_flights", "prediction_log"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "date") and not isinstance(v, (int, float, str)) and type(v).__name__ == "datetime":
        return v.replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False)), key=_key)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) == 10 or len(str(b)) == 10 else a == b
    return a == b


def diff(spark_df: pd.DataFrame, other: pd.DataFrame) -> str | None:
    """None when both tables hold the same rows (any order), else a short description."""
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in other.columns]
    if missing or len(cols) != len(other.columns):
        return f"columns differ: {cols} vs {list(other.columns)}"
    if len(spark_df) != len(other):
        return f"row counts differ: {len(spark_df)} vs {len(other)}"
    a, b = rows_of(spark_df, cols), rows_of(other, cols)
    for ra, rb in zip(a, b):
        if not all(same_value(x, y) for x, y in zip(ra, rb)):
            return f"first differing row: {ra} vs {rb}"
    return None
