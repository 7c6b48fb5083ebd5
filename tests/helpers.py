"""Shared helpers: DuckDB views over a table folder and order-free comparison."""

import datetime
import math

import duckdb

from starlit.sources.schemas import TABLE_SCHEMAS


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v + 1e-9, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def views(tables: dict):
    """A DuckDB connection with the given pandas frames as views."""
    con = duckdb.connect()
    for name, frame in tables.items():
        con.register(name, frame)
    return con
