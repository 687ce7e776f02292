"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import pytest

from boxline.jobs import games, ingest, pages, players
from oracle import assert_same, duckdb_result


def _cases():
    for module in (games, players, pages, ingest):
        for name, sql in vars(module).items():
            if name.endswith("_SQL"):
                yield pytest.param(module, name[:-4].lower(), sql, id=name[:-4].lower())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", list(_cases()))
def test_job_matches_reference_sql(spark, data_root, dataset, module, job, sql):
    data_dir = f"{data_root}/{dataset}"
    got = getattr(module, job)(spark, data_dir).toPandas()
    assert_same(got, duckdb_result(data_dir, sql), job)
