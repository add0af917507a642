"""Check that every query with a SQL definition matches it on both the standard and edge-case tables."""

from importlib.resources import files

import pytest

from tests.comparing import assert_matches_sql
from tillcast import queries
from tillcast.queries import audits, baselines, features, reports, steps

MODULES = (features, audits, reports, baselines, steps)
NAMES = sorted(
    {file.name.removesuffix(".sql") for file in (files(queries) / "sql").iterdir()}
    - {"shared_views"}
)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, request, name, tables):
    [query] = {vars(module)[name] for module in MODULES if name in vars(module)}
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), queries.get_query_sql(name), data_dir)
