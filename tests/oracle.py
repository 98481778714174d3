"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["accounts", "ledger_entries", "trades", "rates", "ledger_files"]


def duckdb_frame(sql: str, base_path: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_path}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    types = [str(t) for t in rel.types]
    exprs = []
    for c, t in zip(cols, types):
        if t.startswith("TIMESTAMP"):
            exprs.append(f'epoch_us("{c}") AS "{c}"')
        elif t == "DATE":
            exprs.append(f'strftime("{c}", \'%Y-%m-%d\') AS "{c}"')
        else:
            exprs.append(f'"{c}"')
    out = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").df()
    con.close()
    return out


def spark_frame(df: DataFrame) -> pd.DataFrame:
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            exprs.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            exprs.append(F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return pd.DataFrame([r.asDict() for r in df.select(*exprs).collect()], columns=df.columns)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(frame: pd.DataFrame, columns):
    out = []
    for rec in frame[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v if v is not None else 0) for v in row)


def compare(spark_df: DataFrame, sql: str, base_path: str, rel: float = 1e-9) -> list[str]:
    """Differences between the two results as messages; empty when they agree as multisets."""
    left = spark_frame(spark_df)
    right = duckdb_frame(sql, base_path)
    problems = []
    if list(left.columns) != list(right.columns):
        return [f"columns differ: {list(left.columns)} vs {list(right.columns)}"]
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs duckdb {len(right)}")
    cols = list(left.columns)
    a = sorted(rows_of(left, cols), key=_sort_key)
    b = sorted(rows_of(right, cols), key=_sort_key)
    bad = 0
    for x, y in zip(a, b):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: spark {x} vs duckdb {y}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
