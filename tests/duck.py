"""Run SQL in DuckDB over a folder of tables, in a separate process.

DuckDB and a live Spark JVM in one process have crashed together, so the
query runs in a child interpreter and its rows come back as JSON.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import subprocess
import sys

_CHILD = r"""
import datetime, decimal, json, sys, duckdb
base, sql = sys.argv[1], sys.stdin.read()
con = duckdb.connect()
con.sql("SET TimeZone = 'UTC'")
for t in ["customers", "restaurants", "riders", "food_orders", "deliveries", "order_feed"]:
    con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
rel = con.sql(sql)
cols = rel.columns
def enc(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v
rows = [[enc(v) for v in r] for r in rel.fetchall()]
json.dump({"columns": cols, "rows": rows}, sys.stdout)
"""


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    out = subprocess.run(
        [sys.executable, "-c", _CHILD, base], input=sql, capture_output=True, text=True, check=False, timeout=600
    )
    if out.returncode != 0:
        raise RuntimeError(out.stderr[-4000:])
    data = json.loads(out.stdout)
    return data["columns"], [tuple(r) for r in data["rows"]]


def normalise(v):
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalise(v) for v in r) for r in df.collect()]


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_bag(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    """Compare two row lists as multisets, floats within a relative tolerance."""
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"

    def sort_key(r):
        return tuple(
            (0, "") if v is None else ((1, round(v, 6)) if isinstance(v, float) else (2, str(v))) for v in r
        )

    g = sorted(got, key=sort_key)
    w = sorted(want, key=sort_key)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, int) and isinstance(y, float) or isinstance(x, float) and isinstance(y, int):
                assert _close(float(x), float(y), rel), (a, b)
            else:
                assert _close(x, y, rel), (a, b)
