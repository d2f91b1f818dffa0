"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def norm_value(x):
    if hasattr(x, "tolist"):
        x = x.tolist()
    if isinstance(x, float):
        return None if math.isnan(x) else float(f"{x:.12g}")
    if isinstance(x, (list, tuple)):
        return tuple(norm_value(y) for y in x)
    if isinstance(x, datetime.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return x.isoformat()
    if isinstance(x, datetime.date):
        return x.isoformat()
    return x


def normalized(rows):
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def duck_rows(data_dir: str, sql: str):
    return normalized(duck(data_dir).execute(sql).fetchall())


def spark_rows(df):
    return normalized([tuple(r) for r in df.collect()])


def itemset_map(df):
    return {tuple(r["itemset"]): r for r in df.collect()}
