"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "web_events", "devices", "raw_hits", "ip_ranges", "player_seasons", "games", "game_details", "teams",
    "actor_films", "matches", "match_details", "medal_awards",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.6g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        row = []
        for v in r:
            if isinstance(v, dict):
                row.append(_norm(v))
            else:
                row.append(_norm(v))
        out.append(tuple(row))
    return out


def duck_rows(con, sql: str) -> list[tuple]:
    res = con.execute(sql)
    rows = res.fetchall()
    out = []
    for r in rows:
        out.append(tuple(_norm(v) for v in r))
    return out


def _key(row):
    return repr(row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    if a != e:
        extra = [r for r in a if r not in e][:5]
        missing = [r for r in e if r not in a][:5]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected\n  unexpected: {extra}\n  missing: {missing}"
        )
