"""Compare a Spark result with the same result computed by DuckDB SQL over the stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = ("host_logs", "container_lines", "container_inventory", "labelled_logs", "prediction_history",
          "alert_history", "cause_catalog", "cause_rules", "alert_thresholds", "counter_state")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every stored table registered as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(value, json_columns=False):
    """A comparable form: UTC-naive times, floats kept, maps as sorted pairs, JSON parsed."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normal(v) for v in value)
    if json_columns and isinstance(value, str):
        return normal(json.loads(value))
    return value


def close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return tuple((v is None, repr(v) if not isinstance(v, (int, float, str)) else v) for v in row)


def assert_same(spark_df, data_dir: str, sql: str, tol: float = 1e-9, json_cols: tuple[str, ...] = (),
                ordered: bool = False) -> int:
    """Assert the two results hold the same rows (as multisets unless ``ordered``); returns the row count."""
    cols, expected = duck_rows(data_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = spark_df.collect()

    def prep(rows):
        return [tuple(normal(v, c in json_cols) for v, c in zip(r, cols)) for r in rows]

    g, e = prep(got), prep(expected)
    if not ordered:
        g, e = sorted(g, key=sort_key), sorted(e, key=sort_key)
    assert len(g) == len(e), f"row counts differ: {len(g)} vs {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(g)
