"""A table partitioned by season that grows by loads, each of which replaces only the seasons it touches.

A load writes its seasons beside the old ones and is then committed by one small row that says which
of them count.  Until then readers see the table as it was, so a load that stops midway loses
nothing and is simply run again.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from .store import read_or_empty

_COMMIT = StructType([
    StructField("number", LongType()), StructField("load", StringType()), StructField("complete", BooleanType()),
    StructField("touched", ArrayType(IntegerType())), StructField("written", ArrayType(IntegerType()))])
#: What tells a file from another one, or from an earlier version of itself.
_FILE = StructType([StructField("file_path", StringType()), StructField("file_size", LongType()),
                    StructField("file_modification_time", TimestampType())])


class SeasonLoads:
    """The table below ``base``; its rows have ``schema``, with a ``season`` column."""

    def __init__(self, spark: SparkSession, base: str, schema: StructType):
        self.spark, self.base, self.schema = spark, base, schema

    def _commits(self) -> list:
        """Commits that still count: the last complete load and those after it."""
        commits = sorted(read_or_empty(self.spark, f"{self.base}/commits/*", _COMMIT).collect(), key=lambda c: c.number)
        return commits[max((n for n, c in enumerate(commits) if c.complete), default=0):]

    def rows(self) -> DataFrame:
        """The table as of the last commit; filters on the season skip the other seasons' files."""
        load_of = {}
        for commit in self._commits():
            for season in commit.touched:
                load_of.pop(season, None)
            load_of |= dict.fromkeys(commit.written, commit.load)
        if not load_of:
            return self.spark.createDataFrame([], self.schema)
        table = f"{self.base}/clean"
        paths = [f"{table}/season={season}/load={load}" for season, load in sorted(load_of.items())]
        return self.spark.read.schema(self.schema).option("basePath", table).parquet(*paths).select(*self.schema.fieldNames())

    def beside(self, name: str, schema: StructType) -> DataFrame:
        """What the loads that count wrote beside the table under ``name``."""
        paths = [f"{self.base}/{name}/{commit.load}" for commit in self._commits()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def new_files(self, source: DataFrame) -> tuple[list[str] | None, DataFrame]:
        """Paths of the files of ``source`` that no load has read yet, and all its files.

        None instead of paths if everything has to be loaded: at first, and when a loaded file has changed or gone.
        """
        present = source.select(*[f"_metadata.{c}" for c in _FILE.fieldNames()]).distinct()
        loaded = self.beside("files", _FILE)
        if not self._commits() or loaded.join(present, _FILE.fieldNames(), "left_anti").limit(1).count():
            return None, present
        return [r.file_path for r in present.join(loaded, _FILE.fieldNames(), "left_anti").collect()], present

    def load(self, rows: DataFrame, touched: list[int] | None, tasks: int, **beside: DataFrame) -> None:
        """Replace the seasons ``touched`` (None: the whole table) by ``rows``, and write the frames ``beside`` it.

        Each task sorts its rows by season before it writes them: give enough ``tasks`` for that to fit in memory.
        With many, a season is written in several parts.
        """
        commits, load = self._commits(), f"load-{uuid4().hex}"
        part = F.pmod(F.xxhash64(*rows.columns), F.lit(1 + tasks // 16))
        rows.withColumn("load", F.lit(load)).repartition(tasks, "season", part).write.mode("append") \
            .partitionBy("season", "load").parquet(f"{self.base}/clean")
        for name, frame in beside.items():
            frame.write.parquet(f"{self.base}/{name}/{load}")
        new = read_or_empty(self.spark, f"{self.base}/clean/season=*/load={load}", self.schema, basePath=f"{self.base}/clean")
        written = [r.season for r in new.select("season").distinct().collect()]
        number = commits[-1].number + 1 if commits else 0
        row = (number, load, touched is None, touched or [], written)
        # Two loads at a time would take the same number: the second one fails here and changes nothing.
        self.spark.createDataFrame([row], _COMMIT).coalesce(1).write.mode("errorifexists").parquet(f"{self.base}/commits/{number:09d}")
