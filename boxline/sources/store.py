"""Append-only tables that jobs add to idempotently.

A job that appends first anti-joins its new rows against what the table
already holds, so running it again, or again after it stopped midway,
adds only what is still missing and never duplicates a key.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is at its path (and not for its schema, say)."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_or_empty(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame with ``schema`` if none exists yet."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], schema)


def dataset_tag(data_dir: str) -> str:
    """Short stable name for the dataset a job reads, used to keep outputs apart."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def load_or_build(spark: SparkSession, base: str, fingerprint: str, build, save, load):
    """Load the artifact recorded for ``fingerprint`` under ``base``, or build and record it.

    Saving follows ``write_once``: a run that stops while saving leaves no
    marker and the next run simply builds again.
    """
    built = []

    def write(folder):
        built.append(build())
        save(built[0], folder)

    folder = write_once(spark, base, fingerprint, write)
    return built[0] if built else load(folder)


def input_fingerprint(*frames: DataFrame, params: str = "") -> str:
    """Fingerprint of some frames' input, plus job parameters.

    For a frame read straight from files, their paths, sizes and modification times are
    summed up by Spark, which works on any storage and notices a file that was replaced in
    place; for any other frame its rows are.
    """
    h = hashlib.sha1(params.encode())
    for df in frames:
        try:
            parts = df.select(F.xxhash64("_metadata.file_path", "_metadata.file_size",
                                         "_metadata.file_modification_time").alias("part")).distinct()
        except AnalysisException:
            parts = df.select(F.xxhash64(*df.columns).alias("part"))
        h.update(str(parts.agg(F.count("*"), F.sum(F.col("part").cast("decimal(38,0)"))).first()).encode())
    return h.hexdigest()[:16]


def materialize(spark: SparkSession, df: DataFrame, base: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under ``base`` and read it back.

    Used where a wide intermediate is read more than once (a self-join) or
    its plan grows too large to optimise: the rest of the job starts from a
    durable table, so a lost executor costs a re-read, not a recompute.
    """
    import uuid

    path = f"{base}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_once(spark: SparkSession, base: str, fingerprint: str, write) -> str:
    """Run ``write(folder)`` once per ``fingerprint`` and return the committed folder.

    The output goes to a fresh attempt folder; only after ``write``
    finishes is a marker naming that folder written.  A rerun with the same
    inputs finds the marker and writes nothing; a run that stopped midway
    left no marker, so the rerun writes a complete new attempt and readers
    never see the partial one.
    """
    import uuid

    marker = f"{base}/{fingerprint}.committed"
    try:
        return spark.read.text(marker).first()[0]
    except AnalysisException as error:
        if not path_missing(error):
            raise
    folder = f"{base}/{fingerprint}-{uuid.uuid4().hex[:12]}"
    write(folder)
    try:
        spark.createDataFrame([(folder,)], "value string").coalesce(1).write \
            .mode("errorifexists").text(marker)
    except AnalysisException:
        return spark.read.text(marker).first()[0]
    return folder
