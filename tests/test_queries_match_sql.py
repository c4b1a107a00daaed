"""Check that each named query with reference SQL returns the same rows as that SQL."""

import pytest

from tests.compare import QUERIES, assert_matches_sql, checking_sql, started_ahead


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark.newSession(), folders[tables]),
            checking_sql(name),
            folders[tables],
        )

    with started_ahead(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sf0.01", "tangled"])
@pytest.mark.parametrize("name", list(filter(checking_sql, QUERIES)))
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()
