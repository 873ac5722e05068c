"""Helpers shared by the tests: DuckDB views over a table folder and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in sorted(v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted(((str(k), _norm(x)) for k, x in v.items()), key=lambda kv: kv[0]))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if v == 0 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(v):
    if isinstance(v, float):
        return ("f", round(v, 5))
    if isinstance(v, tuple):
        return ("t", tuple(_key(x) for x in v))
    if v is None:
        return ("0",)
    return (type(v).__name__, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


_PRIMITIVES = {"LongType": "BIGINT", "IntegerType": "INTEGER", "DoubleType": "DOUBLE", "FloatType": "FLOAT",
               "StringType": "VARCHAR", "BooleanType": "BOOLEAN", "BinaryType": "BLOB", "DateType": "DATE",
               "TimestampType": "TIMESTAMP WITH TIME ZONE", "TimestampNTZType": "TIMESTAMP"}


def _spark_kind(dt) -> str:
    name = type(dt).__name__
    if name == "ArrayType":
        return _spark_kind(dt.elementType) + "[]"
    if name == "StructType":
        return "STRUCT"
    if name == "MapType":
        return "MAP"
    return _PRIMITIVES.get(name, name)


def _duck_kind(t: str) -> str:
    if t.endswith("[]"):
        return _duck_kind(t[:-2]) + "[]"
    for prefix in ("STRUCT", "MAP"):
        if t.startswith(prefix):
            return prefix
    return t


def assert_same_rows(spark_df, con, sql: str, limit_report: int = 5) -> int:
    """Compare a Spark result with DuckDB SQL: column names, column types, and rows
    as multisets (floats to 1e-7)."""
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_kinds = [_duck_kind(str(t)) for t in rel.types]
    duck_rows = rel.fetchall()
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    spark_kinds = [_spark_kind(f.dataType) for f in spark_df.schema.fields]
    assert spark_kinds == duck_kinds, list(zip(spark_df.columns, spark_kinds, duck_kinds))
    got = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit_report]}"
    return len(got)
