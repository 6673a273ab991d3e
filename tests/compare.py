"""Compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb

BANK_TABLES = ("district", "client", "account", "disp", "trans", "loan", "loan_payment")


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the bank tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in BANK_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_rows, duck_rows, rel_tol=1e-9):
    """Multiset equality of two row lists, with a tolerance on floats."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                if not math.isclose(p, q, rel_tol=rel_tol, abs_tol=1e-6):
                    return False, f"first difference: {x} vs {y}"
            elif p != q:
                return False, f"first difference: {x} vs {y}"
    return True, ""


def check(spark_df, con, sql):
    """Assert that ``spark_df`` and the SQL answer hold the same rows."""
    spark_rows = [tuple(r) for r in spark_df.collect()]
    duck_rows = con.execute(sql).fetchall()
    ok, why = rows_equal(spark_rows, duck_rows)
    assert ok, why
