"""Every query with reference SQL equals it, on the dirty sample and at sf0.001."""

import os

import pytest

from shoppulse.catalog import BATCH_QUERIES
from shoppulse.plans.reference_sql import BY_QUERY
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

DATASETS = ["odd", "sf0.001"]


@pytest.fixture(scope="module")
def ducks(data_root):
    return {d: duck(os.path.join(data_root, d)) for d in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, data_root, ducks, name, dataset):
    data_dir = os.path.join(data_root, dataset)
    got = rows_of_spark(BATCH_QUERIES[name](spark, data_dir))
    want = rows_of_duck(ducks[dataset], BY_QUERY[name])
    only_spark, only_sql = diff(got, want)
    assert got == want, f"spark-only {only_spark} sql-only {only_sql}"


def test_every_reference_has_a_query():
    assert set(BY_QUERY) <= set(BATCH_QUERIES)
