"""boxline: Spark jobs for team and player statistics tracked over time.

The package turns raw basketball feeds (team game logs, per-season player
statistics, award winners, roster documents and crawled web pages) into clean
tables, rolling-form features, standings, award rankings and time-ordered
model backtests.  Every job is a Spark DataFrame plan; Python only builds the
plan, solves small linear systems, or parses one page at a time inside tasks.

Layout:
    sources    schemas, table readers and the versioned table writer
    functions  column expressions (NaN handling, seasons, HTML, names)
    operators  DataFrame -> DataFrame building blocks
    plans      model fitting and validation (ridge, forward selection, forest)
    streaming  Structured Streaming jobs
    jobs       ready-to-run jobs taking (spark, data_dir)
"""

__version__ = "0.1.0"
