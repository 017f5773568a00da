"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pandas as pd

TABLES = ["responses", "projects", "files", "keywords", "person_role", "licenses", "repositories",
          "download_attempts", "stored_payloads", "status_updates", "file_responses"]


def duckdb_result(root: str, sql: str, columns: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    df = con.execute(sql).df()
    con.close()
    return df[columns]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)), key=repr)


def _ordered_json(text: str | None) -> str | None:
    return text if text is None else json.dumps(json.loads(text), sort_keys=True)


def diff(spark_df, expected: pd.DataFrame, limit: int = 5, json_columns: tuple[str, ...] = ()) -> list[str]:
    """Multiset difference between a Spark DataFrame and expected rows; empty when equal.

    ``json_columns`` hold JSON text, in which the order of an object's keys doesn't matter.
    """
    got = spark_df.toPandas()[list(expected.columns)]
    for name in json_columns:
        got[name], expected[name] = got[name].map(_ordered_json), expected[name].map(_ordered_json)
    a, b = rows_of(got), rows_of(expected)
    if a == b:
        return []
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    extra = list((ca - cb).elements())[:limit]
    missing = list((cb - ca).elements())[:limit]
    return [f"rows spark={len(a)} expected={len(b)}", f"only in spark: {extra}", f"only expected: {missing}"]
