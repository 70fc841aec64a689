"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, sql: str, data_dir: str, rel: float = 1e-9):
    cols, expected = duck(sql, data_dir)
    got_df = df.select(*cols)
    got = [tuple(r) for r in got_df.collect()]
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    assert len(e) == len(g), f"row count {len(g)} != oracle {len(e)}"
    for re_, rg in zip(e, g):
        for c, a, b in zip(cols, rg, re_):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (c, a, b, rg, re_)
            else:
                assert a == b, (c, a, b, rg, re_)
