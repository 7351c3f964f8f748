"""Small file-system helpers over Hadoop's FileSystem, so any cluster store works."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a small text file; refuse to replace an existing one unless asked."""
    p, fs = _fs(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all; refuse to replace an existing one."""
    publish_texts(spark, [(path, text)])


def publish_texts(spark: SparkSession, texts: Sequence[tuple[str, str]]) -> None:
    """Publish small text files, given as (path, text), one after another in their order.

    Creating files takes most of the time, so drafts of all of them are written side by side first.
    """
    def draft(item: tuple[str, str]) -> str:
        folder, name = item[0].rsplit("/", 1)
        path = f"{folder}/.{name}-{uuid.uuid4().hex}"
        write_text(spark, path, item[1])
        return path

    with ThreadPoolExecutor(16) as pool:
        drafts = list(pool.map(draft, texts))
    for (path, _), written in zip(texts, drafts, strict=True):
        p, fs = _fs(spark, path)
        if fs.exists(p) or not fs.rename(spark._jvm.org.apache.hadoop.fs.Path(written), p):
            raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def is_empty_dir(spark: SparkSession, path: str) -> bool:
    return not list_names(spark, path)


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.mkdirs(p)
