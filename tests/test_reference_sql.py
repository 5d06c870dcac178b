"""Every analysis agrees with its DuckDB reference query on the test tables."""

from __future__ import annotations

import pytest

from orderlens.operators import (
    amounts,
    catalogue,
    cohorts,
    customers,
    geography,
    health,
    journeys,
    kpis,
    measures,
    movements,
    products,
    quality,
    returns,
    rfm,
    slices,
    survival,
)
from orderlens.plans import history, jobs, reports
from tests.compare import diff_rows, duck_connection, duck_rows, same_rows, spark_rows

MODULES = (
    amounts,
    kpis,
    customers,
    products,
    geography,
    journeys,
    cohorts,
    rfm,
    measures,
    quality,
    health,
    returns,
    catalogue,
    survival,
    movements,
    slices,
    history,
)
CASES = sorted(
    (name[:-4].lower(), sql)
    for mod in MODULES
    for name, sql in vars(mod).items()
    if name.endswith("_SQL") and not name.startswith("_")
)


def analysis(name):
    return getattr(reports, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, table_set, name, sql):
    tables = f"{data_root}/{table_set}"
    got = spark_rows(analysis(name)(spark, tables))
    want = duck_rows(duck_connection(tables), sql)
    assert same_rows(got, want), diff_rows(got, want)


def test_every_reference_query_has_an_analysis():
    assert all(analysis(name) for name, _ in CASES)
    assert len(CASES) >= 40
