"""Result comparison helpers for tests: multiset equality with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["invoice_lines", "vendor_aliases", "category_aliases", "store_versions",
          "feed_pages", "count_checks"]


def duck_rows(source_dir: str | Path, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(source_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(normalize(v) for v in row) for row in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(normalize(v) for v in row) for row in df.collect()]


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    fixed = tuple((0, "") if v is None else (1, repr(v)) for v in row if not isinstance(v, float))
    floats = tuple((0, 0.0) if not isinstance(v, float) else (1, round(v, 4)) for v in row)
    return fixed + floats


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b or a == b
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False, rel=1e-9, abs_=1e-6):
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert list(a_cols) == list(e_cols), f"columns differ: {a_cols} vs {e_cols}"
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} vs {len(e_rows)}"
    if not ordered:
        a_rows = sorted(a_rows, key=_sort_key)
        e_rows = sorted(e_rows, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        for c, x, y in zip(a_cols, ra, re_):
            assert close(x, y, rel, abs_), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"
