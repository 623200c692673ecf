"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os

import duckdb

TABLES = ["shop_orders", "text_lines", "word_ticks", "keyed_values", "change_records", "bus_messages", "students", "ip_rules"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, json_cols: bool = False):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((str(k), _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, str) and json_cols:
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def rows_of_spark(df, json_cols=()) -> list[tuple]:
    cols = df.columns
    out = []
    for row in df.collect():
        out.append(tuple(_norm(row[c], c in json_cols) for c in cols))
    return out


def rows_of_duck(con, sql: str, json_cols=()) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(_norm(v, n in json_cols) for v, n in zip(r, names)) for r in cur.fetchall()]
    return names, rows


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same(df, con, sql: str, ordered: bool = False, json_cols=()) -> None:
    names, expected = rows_of_duck(con, sql, json_cols)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = rows_of_spark(df, json_cols)
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert g == e, (g, e)
