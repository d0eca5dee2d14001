"""Every query with a reference statement returns exactly the statement's rows."""

import pytest

from airlock.plans import checks, loads, merge, profiles, reports, rules, service
from tests.oracle import assert_same, duck

MODULES = (checks, reports, rules, loads, merge, profiles, service)
CASES = sorted(
    {
        (name[: -len("_SQL")].lower(), mod)
        for mod in MODULES
        for name in dir(mod)
        if name.endswith("_SQL") and not name.startswith("_") and callable(getattr(mod, name[:-4].lower(), None))
    },
    key=lambda case: case[0],
)


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name,mod", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, con, name, mod):
    query = getattr(mod, name)
    sql = getattr(mod, name.upper() + "_SQL")
    assert_same(query(spark, sf01), con, sql, name)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name,mod", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, odd_con, name, mod):
    """The same comparisons over a small copy of the feeds rich in nulls, copies and repeated keys."""
    query = getattr(mod, name)
    sql = getattr(mod, name.upper() + "_SQL")
    assert_same(query(spark, odd), odd_con, sql, name)
