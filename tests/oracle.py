"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ["db_customers", "db_employees", "db_orders", "wb_customers", "wb_employees", "wb_orders"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), (round(x, 3) if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def _same_row(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, label: str = "") -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    cols = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    assert [c[0] for c in cols] == df.columns, f"{label}: columns {df.columns} vs {[c[0] for c in cols]}"
    if len(got) != len(want) or not all(_same_row(a, b) for a, b in zip(got, want)):
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
