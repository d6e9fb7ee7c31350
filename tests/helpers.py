"""Compare a Spark result with a DuckDB reference query over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("states", "boundaries", "climate_responses", "fetch_windows", "detections", "request_log")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_connection(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float)) else x) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, tol: float = 1e-9, round_for_sort: int = 6):
    """Rows of ``spark_df`` equal the reference rows as a multiset, floats within ``tol``."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    ref_cols, ref = duck_rows(data_dir, sql)
    assert [c.lower() for c in ref_cols] == [c.lower() for c in cols], (ref_cols, cols)
    ref = [tuple(_norm(v) for v in r) for r in ref]
    assert len(got) == len(ref), f"{len(got)} rows vs reference {len(ref)}"

    def key(row):
        return _sort_key(tuple(round(x, round_for_sort) if isinstance(x, float) else x for x in row))

    got.sort(key=key)
    ref.sort(key=key)
    bad = [(g, r) for g, r in zip(got, ref) if not _close(g, r, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
