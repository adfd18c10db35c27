"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["corpus_lines", "passage_lines", "mentions", "entity_links", "failed_ids", "kb_entities", "aliases",
          "word_vectors", "entity_ids", "title_overrides"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple((k, norm(x, digits)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if hasattr(v, "tolist"):
        return norm(v.tolist(), digits)
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def _coarse(v):
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _close(got: Counter, want: Counter) -> bool:
    """Equal up to float rounding: rows paired after sorting on coarsely rounded values."""
    a = sorted(got.elements(), key=lambda r: repr(_coarse(r)))
    b = sorted(want.elements(), key=lambda r: repr(_coarse(r)))
    return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, show: int = 5) -> str:
    """Empty string when equal as multisets, else a short description."""
    cols, want = duck_rows(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} duckdb {cols}"
    got = spark_rows(df)
    if got == want or _close(got, want):
        return ""
    extra = list((got - want).elements())[:show]
    missing = list((want - got).elements())[:show]
    return (f"spark {sum(got.values())} rows, duckdb {sum(want.values())} rows\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}")
