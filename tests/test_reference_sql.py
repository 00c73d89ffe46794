"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from emojitally.plans import jobs, reference_sql, reference_sql_names
from support import diff, duck_rows, duckdb_for, spark_rows

EXACT = [n for n in reference_sql_names() if not n.startswith("approx_") or n == "approx_top_reacted_posts"]


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_for(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duckdb_for(odd_dir)


@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = spark_rows(df, df.columns)
    want = duck_rows(duck_sf001, reference_sql(name), df.columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    df = getattr(jobs, name)(spark, odd_dir)
    got = spark_rows(df, df.columns)
    want = duck_rows(duck_odd, reference_sql(name), df.columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name, key", [("approx_post_reactor_count", "post_id"),
                                       ("approx_daily_reactors", "day")])
def test_estimates_within_error(spark, sf001, duck_sf001, name, key):
    df = getattr(jobs, name)(spark, sf001)
    value = "reaction_users_count" if name == "approx_post_reactor_count" else "reactors"
    got = {r[0]: r[1] for r in spark_rows(df, [key, value])}
    want = {r[0]: r[1] for r in duck_rows(duck_sf001, reference_sql(name), [key, value])}
    assert set(got) == set(want)
    for k, exact in want.items():
        assert abs(got[k] - exact) <= max(2, 0.05 * exact), (k, got[k], exact)
    if name == "approx_daily_reactors":
        clicks = {r[0]: r[1] for r in spark_rows(df, ["day", "clicks"])}
        exact_clicks = {r[0]: r[1] for r in duck_rows(duck_sf001, reference_sql(name), ["day", "clicks"])}
        assert clicks == exact_clicks
