"""Every job that has reference SQL returns exactly the rows the SQL states
(as a multiset; floats to 9 significant digits), on the smallest scale and
on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from shopstar.plans import jobs, mart
from shopstar.plans.reference_sql import reference_names, reference_sql
from tests.conftest import data_dir
from tests.reference_compare import compare, duck

ORDERED = {
    "staging_row_counts", "qa_report", "year_month_rollup", "revenue_by_month", "revenue_rolling_3m",
    "top_categories", "cohort_activity", "state_totals", "delivery_histogram", "json_export",
}


def job(name):
    return getattr(jobs, name, None) or getattr(mart, name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    msg = compare(job(name)(spark, path), con, reference_sql(name), ordered=name in ORDERED)
    assert msg is None, msg
