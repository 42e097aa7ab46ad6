"""Sources and sinks on small files and an in-process database.  All rows are made up for the tests."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from retailvault.session import scratch_path
from retailvault.sources.files import read_delimited, read_with_schema

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def write_lines(spark, path, lines):
    spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, value string").coalesce(1) \
        .sortWithinPartitions("i").select("value").write.text(path)


def test_delimited_file_splits_malformed_lines(spark):
    path = scratch_path(spark, "delimited")
    write_lines(spark, path, ["STORE ID|STORE NAME|OPEN DATE", " 12 | Main Street |01/02/2020", "7|Side||", "7|Kiosk|",
                              "only one field"])
    good, bad = read_delimited(spark, path, trim_cols=("store_id", "store_name"))
    assert good.columns == ["store_id", "store_name", "open_date"]
    assert {(r.store_id, r.store_name, r.open_date) for r in good.collect()} == {("12", "Main Street", "01/02/2020"),
                                                                                ("7", "Kiosk", None)}
    assert {r.corrupt for r in bad.collect()} == {"7|Side||", "only one field"}


def test_headerless_file_typed_by_schema_file(spark):
    root = scratch_path(spark, "schema_files")
    schema = StructType([StructField("currency", StringType()), StructField("description", StringType())])
    spark.createDataFrame([(json.dumps(schema.jsonValue()),)], "value string").coalesce(1).write.text(f"{root}/schema")
    spark.createDataFrame([("CAD", "Dollar, Canada")], "currency string, description string") \
        .write.csv(f"{root}/files/rates_20220105")
    out = read_with_schema(spark, f"{root}/files", f"{root}/schema", date_pattern=r"rates_(\d{8})").collect()
    assert [(r.currency, r.description, r.file_date) for r in out] == [("CAD", "Dollar, Canada", "20220105")]
