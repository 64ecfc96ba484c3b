"""Hand-computed results on the small sales fixture."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests import fixtures
from tests.sql_compare import norm
from tillstar.plans.model import Star


@pytest.fixture(scope="module")
def star(spark):
    return Star(fixtures.extracts(spark))


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def expect(*tuples):
    return [tuple(norm(x) for x in t) for t in tuples]


def test_fact_measures(star):
    got = star.fact_sales.orderBy("sale_id").select(
        "sale_id", "order_item_id", "channel_id", "gross_revenue", "net_revenue", "cogs", "gross_margin")
    assert rows(got) == expect(
        (1, 1, 1, D("80"), D("80"), D("44"), D("36")),
        (2, 2, 1, D("59.97"), D("56.9715"), D("28.5"), D("28.4715")),
        (3, 3, 3, D("100"), D("90"), D("95"), D("-5")),
        (4, 4, 2, D("40"), D("40"), D("22"), D("18")),
        (5, 5, 1, D("79.96"), D("67.966"), D("38"), D("29.966")),
        (6, 6, 3, D("200"), D("200"), D("190"), D("10")),
        (7, 7, 2, D("160"), D("144"), D("88"), D("56")))


def test_dim_date_calendar(star):
    d = {r.full_date: r for r in star.dim_date.collect()}
    assert len(d) == 6
    sat = d[dt.date(2022, 1, 1)]
    assert (sat.week_of_year, sat.year, sat.day_of_week, sat.is_weekend) == (52, 2022, "Saturday", True)
    mon = d[dt.date(2024, 12, 30)]
    assert (mon.week_of_year, mon.year, mon.day_of_week, mon.is_weekend, mon.date_id) == (1, 2024, "Monday", False,
                                                                                            20241230)


def test_later_product_version_wins(spark):
    products = fixtures.PRODUCTS + [(1, "Kettle", "Home", "40.00", "30.00", "S1")]
    star = Star(fixtures.extracts(spark, products=products))
    assert star.dim_product.count() == 3
    costs = {r.order_item_id: r.unit_cost for r in star.fact_sales.collect()}
    assert costs[1] == D("30") and costs[4] == D("30")


def test_repeated_line_keeps_both_with_distinct_sale_ids(spark):
    lines = fixtures.LINES + [fixtures.LINES[0]]
    star = Star(fixtures.extracts(spark, lines=lines))
    fact = star.fact_sales.collect()
    assert len(fact) == 8 and len({r.sale_id for r in fact}) == 8
    assert sorted(r.sale_id for r in fact) == list(range(1, 9))
