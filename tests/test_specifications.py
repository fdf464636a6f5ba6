"""Compare every query that has a single correct result with its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from forecourt.queries.index import all_queries, get_reference_sql
from tests.support import NO_BROADCAST_CONF, assert_same_table, run_sql, settings

QUERIES = all_queries()
QUERIES_WITH_SPECS = sorted(
    name for name, query in QUERIES.items() if get_reference_sql(query)
)
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    **NO_BROADCAST_CONF,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "blank", "empty"])
def outcome(request, spark, datasets):
    """Return a dataset path and a future per query. Queries share no state, so run concurrently."""
    is_sample = request.param == "sample"
    folder = (
        str(datasets / "sf0.01")
        if is_sample
        else request.getfixturevalue(request.param)
    )
    conf_overrides = NON_DEFAULT_SESSION_CONF if request.param == "awkward" else {}

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, folder).toArrow()

    with settings(spark, conf_overrides), ThreadPoolExecutor(6) as pool:
        return folder, {
            name: pool.submit(run_query, name) for name in QUERIES_WITH_SPECS
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_reference_sql(outcome, name):
    folder, futures = outcome
    assert_same_table(
        futures[name].result(), run_sql(folder, get_reference_sql(QUERIES[name]))
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SPECS))
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty, name
):
    assert QUERIES[name](spark, empty).collect() == []


def test_branch_report_is_ordered_by_year_then_units_descending(spark, awkward):
    rows = QUERIES["branch_year_report"](spark, awkward).collect()
    sort_keys = [
        (
            row.sale_year is not None,
            row.sale_year,
            row.total_unit is None,
            -(row.total_unit or 0),
        )
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
