"""Run an SQL statement on DuckDB and compare it with a Spark DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "team_roster", "team_aliases", "feed_payloads", "feed_responses", "game_batches",
    "game_results", "forecasts", "run_outcomes", "settlement_log",
)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    return v


def rows_of_duck(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(norm(x) for x in r) for r in df.collect()]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(spark_df, con, sql: str, order_by=None):
    """Equal as multisets; with ``order_by`` (column names) the sort-key columns also come in the same order.

    Rows that tie on the sort key may come in any order.
    """
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert Counter(map(_key, s_rows)) == Counter(map(_key, d_rows)), _diff(s_rows, d_rows)
    if order_by:
        idx = [s_cols.index(c) for c in order_by]
        s_keys = [tuple(r[i] for i in idx) for r in s_rows]
        d_keys = [tuple(r[i] for i in idx) for r in d_rows]
        assert s_keys == d_keys, "rows come in a different order"


def assert_close(spark_df, con, sql: str):
    """The same rows, where sums of floating-point numbers may differ in their last digits."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    assert s_cols == d_cols and len(s_rows) == len(d_rows)
    for ours, theirs in zip(sorted(s_rows, key=_key), sorted(d_rows, key=_key)):
        for a, b in zip(ours, theirs):
            assert a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)), (ours, theirs)


def _diff(a, b):
    ca, cb = Counter(map(_key, a)), Counter(map(_key, b))
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return f"{len(a)} spark rows vs {len(b)} SQL rows; spark only {only_a}; SQL only {only_b}"
