"""Check that job outputs match their reference SQL definitions."""

import pytest

from holdfast.plans import (
    customers,
    customers_sql,
    features,
)
from tests.support import run_sql


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_active_customer_estimates_are_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    expected_dtypes, exact_rows = run_sql(
        tables_dir, customers_sql.EXACT_ACTIVE_CUSTOMERS
    )
    approx_df = customers.approx_active_customers(spark, tables_dir)
    assert approx_df.dtypes == expected_dtypes
    for actual, expected in zip(
        sorted(approx_df.collect()), sorted(exact_rows), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
