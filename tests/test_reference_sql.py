"""Every query that has reference SQL returns exactly the rows DuckDB computes.

Runs on the small table copy with nulls, repeated rows and repeated keys when it is
present, else on the smallest scale.
"""

import os

import pytest

from ledgerline import reference_sql
from ledgerline.plans import jobs
from support import assert_same_rows, duck_connection


def _root() -> str:
    base = os.environ["TEST_DATA_DIR"]
    odd = os.path.join(base, "odd")
    return odd if os.path.isdir(odd) else os.path.join(base, "sf0.001")


@pytest.fixture(scope="module")
def duck():
    return duck_connection(_root())


@pytest.mark.parametrize("name", reference_sql.available())
def test_query_matches_reference(spark, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, _root()), duck, reference_sql.statement(name))
