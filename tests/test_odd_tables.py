"""The result-SQL comparisons again on the odd tables: NULLs, repeated rows, repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_views
from tests.test_result_sql import CASES


@pytest.fixture(scope="module")
def duck_odd():
    return duck_views(data_dir("odd"))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_reference_sql(spark, duck_odd, job, sql):
    assert_same_rows(job(spark, data_dir("odd")), duck_odd, sql)
