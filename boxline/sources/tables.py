"""Readers for the raw feeds stored as Parquet under one data folder."""

from __future__ import annotations

import os
from collections import defaultdict
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (a file or a folder of files)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw feed with its declared schema (no inference pass)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV exports of a feed (a file or a folder) into the feed's declared schema.

    Every file has a header of its own.  Columns are found by name, in any order; others are
    ignored and a file that lacks one raises.  Quotes within quoted fields are doubled, and
    quoted fields may span lines.  Files without a byte are skipped.

    Text passes unchanged: a bare empty field is null, a quoted one is empty text.  Other
    fields are cast with ``try_cast``: missing-value tokens such as ``NA``, other values that
    do not parse and NaN become null, so one stray token never fails the read.
    """
    from ..functions.cleaning import nan_to_null

    schema = SCHEMAS[name]
    # Bare empty fields are marked by a value made up here, which no file can hold.
    reader = spark.read.options(header=True, enforceSchema=False, multiLine=True, escape='"', nullValue=uuid4().hex)
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path").collect()
    by_header = defaultdict(list)
    for file in sorted(f.path for f in files):
        by_header[tuple(reader.csv(file).columns)].append(file)  # reads the header only
    for header, same in (by_header or {(): [path]}).items():
        if missing := [f.name for f in schema.fields if f.name not in header]:
            raise ValueError(f"{same[0]} lacks columns of {name}: {', '.join(missing)}")
    # One cast a field and no more: with longer expressions, the code Spark generates for a wide row is too long to be compiled.
    typed = [reader.csv(same).select(*[
        F.col(f.name) if f.dataType == StringType() else F.col(f.name).try_cast(f.dataType).alias(f.name)
        for f in schema.fields]) for same in by_header.values()]
    return nan_to_null(reduce(DataFrame.unionByName, typed))


def read_page_files(spark: SparkSession, folder: str, kind: str | None = None) -> DataFrame:
    """Pages stored one file per page: (kind, file_name, html), each file read whole."""
    df = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("html"))
    return df.select(F.lit(kind).cast("string").alias("kind"), "file_name", "html")


def read_roster_files(spark: SparkSession, path: str) -> DataFrame:
    """Roster documents stored as JSON files (one document per file), parsed with the roster schema.

    A file that does not parse gives a row of nulls, so it has no players.
    """
    from .schemas import ROSTER_BODY

    return spark.read.schema(ROSTER_BODY).option("multiLine", True).json(path)
