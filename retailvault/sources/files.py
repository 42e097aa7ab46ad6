"""Delimited text files: header-named files read as text with malformed lines split off, and
headerless files typed by a declared schema file."""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def normalise_name(name: str) -> str:
    """Column names lower-cased with runs of spaces as underscores."""
    return re.sub(r"\s+", "_", name.strip().lower())


def read_delimited(spark: SparkSession, path: str, sep: str = "|", header: bool = True,
                   trim_cols: tuple[str, ...] = (), corrupt_col: str = "corrupt") -> tuple[DataFrame, DataFrame]:
    """Read delimited text files as all-text columns; return (good, bad).

    Column names come from the header and are normalised.  Lines whose field count differs
    from the header are bad: they keep their raw text in ``corrupt_col``.  Listed columns
    are trimmed.  Empty fields read as NULL.
    """
    names = spark.read.option("sep", sep).option("header", header).csv(path).columns
    schema = StructType([StructField(normalise_name(n), StringType()) for n in names]
                        + [StructField(corrupt_col, StringType())])
    raw = (spark.read.schema(schema).option("sep", sep).option("header", header).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", corrupt_col).csv(path)).cache()
    good = clean_input(raw.filter(F.col(corrupt_col).isNull()).drop(corrupt_col), trim_cols)
    bad = raw.filter(F.col(corrupt_col).isNotNull()).select(corrupt_col)
    return good, bad


def clean_input(df: DataFrame, trim_cols) -> DataFrame:
    """Normalise column names and trim the listed columns."""
    out = df.toDF(*[normalise_name(c) for c in df.columns])
    for c in trim_cols:
        out = out.withColumn(c, F.trim(c))
    return out


def read_schema_file(spark: SparkSession, schema_path: str) -> StructType:
    """A Spark schema in JSON form, read from a (small) schema file on the shared file system."""
    text = spark.read.text(schema_path, wholetext=True).first()[0]
    return StructType.fromJson(json.loads(text))


def read_with_schema(spark: SparkSession, path: str, schema_path: str, date_pattern: str | None = r"(\d{8})",
                     date_col: str = "file_date") -> DataFrame:
    """Headerless comma-separated files typed by a declared schema; optionally the file date from the file path."""
    schema = read_schema_file(spark, schema_path)
    df = spark.read.schema(schema).option("header", False).option("recursiveFileLookup", True).csv(path)
    if date_pattern:
        df = df.withColumn(date_col, F.regexp_extract(F.col("_metadata.file_path"), date_pattern, 1))
    return df
