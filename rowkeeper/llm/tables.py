"""Reading the corpus tables, and columns for their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Everything that separates words, as a Java regular expression.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a folder that holds `<table>.parquet` files or folders."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def without_spaces(text: Column) -> Column:
    """The text without any of the characters that separate words."""
    for space in " \n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text
