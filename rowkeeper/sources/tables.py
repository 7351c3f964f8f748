"""Reading tables under a declared schema, and literal relations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A file of a table does not hold the declared columns and types."""


def _files_of(spark: SparkSession, path: str) -> list[str]:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(path)
    status = fs.getFileStatus(jvm_path)
    if status.isFile():
        return [path]
    out = []
    it = fs.listFiles(jvm_path, True)
    while it.hasNext():
        p = it.next().getPath()
        name = p.getName()
        if not name.startswith(("_", ".")):
            out.append(p.toString())
    return out


def table_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every row of a Parquet table with exactly the declared schema.

    The footer of every file is compared with the declaration first, by the
    executors (only footers are read), so a file that lacks a column or
    stores it with another type fails the job instead of being cast, padded
    with NULLs or skipped.  The scan then reads with the declared schema, so
    column pruning and filter pushdown still apply.
    """
    files = _files_of(spark, path)
    if not files:
        return spark.createDataFrame([], schema)
    wanted = {f.name: f.dataType.simpleString() for f in schema.fields}

    def check(it):
        import pandas as pd
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for pdf in it:
            bad = []
            for f in pdf["path"]:
                fs, local = pafs.FileSystem.from_uri(f)
                found = pq.read_schema(local, filesystem=fs)
                have = {n: _arrow_type_name(found.field(n).type) for n in found.names}
                for col, dtype in wanted.items():
                    if col not in have:
                        bad.append(f"{f}: column {col} is missing")
                    elif have[col] != dtype:
                        bad.append(f"{f}: column {col} is {have[col]}, declared {dtype}")
            yield pd.DataFrame({"problem": bad}, dtype=object)

    listing = spark.createDataFrame([(f,) for f in files], "path string")
    problems = listing.mapInPandas(check, "problem string").limit(5).collect()
    if problems:
        raise SchemaMismatch("; ".join(r["problem"] for r in problems))
    return spark.read.schema(schema).parquet(path)


def _arrow_type_name(t) -> str:
    import pyarrow as pa

    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pa.types.is_timestamp(t):
        return "timestamp_ntz" if t.tz is None else "timestamp"
    if pa.types.is_date32(t):
        return "date"
    return str(t)


def values_source(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str) -> DataFrame:
    """A relation of literal rows, typed by ``schema``; joinable like any table."""
    return spark.createDataFrame(list(rows), schema)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with a declared schema when given."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)
