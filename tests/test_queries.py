"""Check every built-in query against its reference SQL, or against brute force where SQL cannot express it."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortwise.cli import discover_queries
from cohortwise.queries import plain_sql
from tests.comparison import assert_same_table, run_reference_sql
from tests.query_checks import CHECKS, Bank

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(plain_sql.names()))


@pytest.fixture(scope="module")
def banks(odd_bank, data_root) -> dict[str, Bank]:
    return {"odd_rows": Bank(odd_bank), "warehouse": Bank(str(data_root / "sf0.01"))}


@pytest.fixture(scope="module")
def result_of(request, spark, banks):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle on such small data."""

    def run_query(name: str, bank: str):
        return QUERIES[name](spark, banks[bank].data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "result_of" in item.fixturenames
    ]
    executor = ThreadPoolExecutor(4)
    futures = {
        (case["name"], case["bank"]): executor.submit(run_query, **case)
        for case in selected_cases
    }
    yield lambda name, bank: futures[name, bank].result()
    executor.shutdown(cancel_futures=True)


def test_every_query_has_reference_sql_or_brute_force_check():
    assert sorted([*QUERIES_WITH_SQL, *CHECKS]) == sorted(QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("bank", ["odd_rows", "warehouse"])
def test_query_matches_reference_sql(result_of, banks, name, bank):
    assert_same_table(
        result_of(name, bank), run_reference_sql(banks[bank].data_dir, name)
    )


@pytest.mark.parametrize("name", sorted(CHECKS))
@pytest.mark.parametrize("bank", ["odd_rows"])
def test_query_matches_brute_force(result_of, banks, name, bank):
    CHECKS[name](result_of(name, bank).to_pandas(), banks[bank])
