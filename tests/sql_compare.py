"""Compare a Spark result with DuckDB SQL over the same extract files."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["shop_customers", "shop_products", "shop_orders", "shop_order_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return format(round(v, 6), ".6f")
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return format(decimal.Decimal(v), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return str(v)


def normalized(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def sql_rows(folder: str, sql: str) -> tuple[list[str], list]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches(df, folder: str, sql: str, ordered: bool = False):
    """Spark rows equal the SQL rows, column names and values alike."""
    cols, expected = sql_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(norm(x) for x in r) for r in got] == [tuple(norm(x) for x in r) for r in expected]
    else:
        g, e = normalized(got), normalized(expected)
        if g != e:
            missing = [r for r in e if r not in set(g)][:5]
            extra = [r for r in g if r not in set(e)][:5]
            raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
