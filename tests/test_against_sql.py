"""Each job with expected-result SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from shoplytics.plans import activity, loads, orders, sales
from shoplytics.plans.oracles import ORACLE_SQL
from shoplytics.plans.common import DEFAULT_DAY
from tests.conftest import assert_same_rows, data_dir, duck

JOBS = {
    **{n: getattr(activity, n) for n in dir(activity) if n in ORACLE_SQL},
    **{n: getattr(orders, n) for n in dir(orders) if n in ORACLE_SQL},
    **{n: getattr(sales, n) for n in dir(sales) if n in ORACLE_SQL},
    **{n: getattr(loads, n) for n in dir(loads) if n in ORACLE_SQL},
}
JOBS["order_state_merge"] = loads.order_state_merge
JOBS["dau_first_launch"] = activity.dau_backfill_rows
JOBS["cdc_records"] = orders.cdc_captured_orders


def test_every_sql_check_has_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, folder, name):
    path = data_dir(folder)
    result = duck(path).execute(ORACLE_SQL[name])
    expected_columns = [d[0] for d in result.description]
    expected = result.fetchall()
    # The export has no default day.
    job = JOBS[name](spark, path, **({"day": DEFAULT_DAY} if name == "sale_export" else {}))
    assert job.columns == expected_columns
    assert_same_rows(job.collect(), expected)
