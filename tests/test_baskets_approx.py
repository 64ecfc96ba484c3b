import pytest

from tests.sql_compare import assert_matches
from tillstar.plans import baskets, baskets_sql

BASKET_JOBS = ["product_copurchase_pairs", "frequent_product_sets", "product_association_rules",
               "product_copurchase_components"]


@pytest.mark.parametrize("name", BASKET_JOBS)
def test_basket_job_matches_brute_force(spark, odd, name):
    assert_matches(getattr(baskets, name)(spark, odd), odd, getattr(baskets_sql, name.upper() + "_SQL"))


def test_frequent_sets_are_downward_closed(spark, odd):
    sets = {tuple(r.items) for r in baskets.frequent_product_sets(spark, odd).collect()}
    for s in sets:
        for drop in range(len(s)):
            sub = s[:drop] + s[drop + 1:]
            assert not sub or sub in sets
