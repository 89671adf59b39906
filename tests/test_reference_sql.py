"""Every report and load equals its reference SQL run in DuckDB on the same tables."""

import pytest

from cohortmart.plans import jobs
from cohortmart.plans.reference_sql import REFERENCE_SQL
from reference import diff, duck, spark_rows, sql_rows

# The small copies: sf0.001 and the copy with nulls, repeated rows and repeated keys.
DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_dir):
    return {name: duck(f"{data_dir}/{name}") for name in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, data_dir, connections, name, dataset):
    job = getattr(jobs, f"{name}_job")
    got = spark_rows(job(spark, f"{data_dir}/{dataset}"))
    want = sql_rows(connections[dataset], REFERENCE_SQL[name])
    assert not diff(got, want), diff(got, want)
