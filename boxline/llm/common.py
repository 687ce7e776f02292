"""Helpers shared by the text operators: tables, stored intermediates and tokenising bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import workspace_dir
from ..sources.store import materialize
from ..sources.tables import table_path

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))

#: Lower-cases A-Z and leaves every other byte alone.
LOWER_CASE = bytes.maketrans(_UPPER, _LOWER)

#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
#: What ``split()`` then returns are runs of letters, digits and non-ASCII characters.
WORDS_ONLY = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate to the shared folder and read it back.

    Later steps start from durable files: a lost executor costs a re-read, and
    expensive columns are computed once.
    """
    return materialize(df.sparkSession, df, workspace_dir(df.sparkSession, "llm", name))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it (case is ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold_of(column: str, folds: int):
    """Fold of a row: crc32 of the id as text, modulo ``folds`` (null ids count as empty text)."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds
