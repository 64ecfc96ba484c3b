"""Sales seen in time: hand-computed results and reference SQL."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests import fixtures
from tests.sql_compare import assert_matches, norm
from tillstar.plans import customers, history, history_sql, sales
from tillstar.plans.model import Star
from tillstar.sources.extracts import extracts_from_frames

JOBS = {"margin_at_sale_cost": history, "customer_history_sales": history, "month_close_restatement": history,
        "revenue_change_drivers": sales, "customer_reactivation": customers}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, odd, name):
    assert_matches(getattr(JOBS[name], name)(spark, odd), odd, getattr(history_sql, name.upper() + "_SQL"))


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text + "T02:00")


def star(spark, customers=(), products=(), orders=(), lines=()) -> Star:
    """A star of made-up rows that end with the day of their extract."""
    frames = [spark.createDataFrame([(*r[:-1], day(r[-1]), i) for i, r in enumerate(rows, 1)], schema) for rows, schema in (
        (customers, fixtures.C_SCHEMA), (products, fixtures.P_SCHEMA), (orders, fixtures.O_SCHEMA), (lines, fixtures.L_SCHEMA))]
    return Star(extracts_from_frames(*frames))


def rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def expect(*found) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in found]


def order(number, date, extracted, status="completed", customer=1):
    return number, customer, date, status, "online", "cash", extracted


def line(number, order_id, product, quantity, price, extracted="2024-01-02"):
    return number, order_id, product, str(quantity), price, "0", extracted


def cup(cost, extracted, number=1):
    return number, "Cup", "Home", "10.00", cost, "S1", extracted


def test_margin_uses_the_cost_in_force(spark):
    """Before the first version its cost holds, malformed ones are passed over,
    the last of a day counts and unknown products cost nothing."""
    products = [cup("4.00", "2024-02-10"), cup("5.00", "2024-02-10"), cup("n/a", "2024-03-01"), cup("6.00", "2024-04-01")]
    orders = [order(1, "2024-01-05", "2024-01-06"), order(2, "2024-02-10", "2024-02-11"), order(3, "2024-03-20", "2024-03-21"),
              order(4, "2024-04-01", "2024-04-02")]
    lines = [line(1, 1, 1, 2, "10.00"), line(2, 2, 1, 1, "10.00"), line(3, 3, 1, 1, "10.00"), line(4, 4, 1, 3, "10.00"),
             line(5, 4, 77, 1, "10.00"), line(6, 4, None, 1, "1.00")]
    assert rows(history.sale_cost_margin(star(spark, products=products, orders=orders, lines=lines))) == expect(
        (2024, 1, 20, 8, 12, 1), (2024, 2, 10, 4, 5, 1), (2024, 3, 10, 4, 5, 1), (2024, 4, 41, 23, 23, 0))


def person(city, extracted, email="a@example.com"):
    return 1, "Ana", "Ruiz", email, city, "Retail", "2020-01-01", extracted


def test_customer_states_and_their_sales(spark):
    """Equal versions in a row are one state; a return to an old state is a new one."""
    people = [person("Oslo", "2024-01-10"), person("Oslo", "2024-01-20"), person("Lima", "2024-02-10"),
              person("Lima", "2024-02-20", None), person("Oslo", "2024-03-10")]
    people.append((2, "Kai", "Lund", None, None, None, None, "2024-01-01"))
    orders = [order(1, "2023-12-01", "2023-12-02"), order(2, "2024-02-09", "2024-02-10"), order(3, "2024-02-10", "2024-02-11"),
              order(4, "2024-05-01", "2024-05-02"), order(5, "2024-05-01", "2024-05-02"), order(6, "2024-05-01", "2024-05-02", customer=9)]
    lines = [line(i, i, 1, i, "1.00") for i in range(1, 7)]
    got = history.sales_by_customer_state(star(spark, people, [cup("0.50", "2024-01-01")], orders, lines)).select(
        "customer_id", "version", "city", "valid_from", "valid_to", "completed_orders", "net_revenue")
    days = [day("2024-01-10"), day("2024-02-10"), day("2024-02-20"), day("2024-03-10")]
    assert rows(got) == expect(
        (1, 1, "Oslo", days[0], days[1], 2, 3), (1, 2, "Lima", days[1], days[2], 1, 3), (1, 3, "Lima", days[2], days[3], 0, 0),
        (1, 4, "Oslo", days[3], None, 2, 9), (2, 1, None, day("2024-01-01"), None, 0, 0))


def test_history_agrees_with_the_present(spark, odd):
    """The last states are the customer dimension, and their sales add up."""
    whole = Star.load(spark, odd)
    states = history.sales_by_customer_state(whole).checkpoint()
    last = states.where("valid_to is null").select("customer_id", *history.STATE)
    assert last.exceptAll(whole.dim_customer.select(last.columns)).count() == 0 and last.count() == whole.dim_customer.count()
    total = states.groupBy("customer_id").sum("net_revenue").toDF("customer_id", "net")
    present = customers.customer_lifetime_value(spark, odd)
    assert present.join(total, "customer_id").where("net <> completed_net_revenue").count() == 0


def test_months_after_their_close(spark):
    """January closes on 6 February: order 2 comes late, order 3 is returned
    later, order 4 was still open, line 5 comes late, order 6 moves to February."""
    orders = [order(1, "2024-01-05", "2024-01-06"), order(2, "2024-01-31", "2024-02-07"), order(3, "2024-01-08", "2024-01-09"),
              order(3, "2024-01-08", "2024-03-01", "returned"), order(4, "2024-01-08", "2024-01-09", "pending"),
              order(4, "2024-01-08", "2024-02-10"), order(6, "2024-01-09", "2024-01-10"), order(6, "2024-02-09", "2024-02-20")]
    lines = [line(1, 1, 1, 1, "1.00"), line(2, 2, 1, 1, "2.00"), line(3, 3, 1, 1, "4.00"), line(4, 4, 1, 1, "8.00"),
             line(5, 1, 1, 1, "16.00", "2024-02-08"), line(6, 6, 1, 1, "32.00"), line(7, 1, 2, 1, "64.00"), line(8, 1, 3, 1, "128.00")]
    products = [cup("0.50", "2024-01-01"), cup("n/a", "2024-01-01", 2), cup("0.50", "2024-03-01", 2), cup("0.50", "2024-01-01", 3),
                cup("n/a", "2024-03-01", 3)]
    got = history.month_restatement(star(spark, products=products, orders=orders, lines=lines))
    assert rows(got) == expect(
        (dt.date(2024, 1, 1), 1 + 4 + 32 + 128, 2 + 8 + 16 + 64, 4 + 32 + 128, 1 + 2 + 8 + 16 + 64), (dt.date(2024, 2, 1), 32, 0, 0, 32))


def test_months_are_compared_without_moving_lines_again(spark):
    """Lines are dealt by order once and summed where they are."""
    got = history.month_restatement(star(spark, orders=[order(1, "2024-01-05", "2024-01-06")], lines=[line(1, 1, 1, 1, "1.00")]))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" in plan and "hashpartitioning(row_no" not in plan


def test_change_drivers_add_up(spark):
    """Cup: 2 for 20, then 3 for 33: 10 more by volume, 3 by price. Product 2
    ends, 3 starts, the unknown 9 has no category; 2026 has no year before."""
    products = [cup("1.00", "2023-01-01", n) for n in (1, 2, 3)]
    orders = [order(1, "2023-05-01", "2023-05-02"), order(2, "2024-05-01", "2024-05-02"), order(3, "2026-05-01", "2026-05-02")]
    lines = [line(1, 1, 1, 2, "10.00"), line(2, 2, 1, 3, "11.00"), line(3, 1, 2, 1, "7.00"), line(4, 2, 3, 1, "5.00"),
             line(5, 2, 9, 1, "1.00"), line(6, 1, None, 3, "1.00"), line(7, 2, None, 1, "1.00"), line(8, 3, 1, 1, "1.00")]
    got = rows(sales.change_drivers(star(spark, products=products, orders=orders, lines=lines)))
    assert got == expect((None, 2024, 3, 2, -2, 0, 1), ("Home", 2024, 27, 38, 10, 3, -2))


def test_customers_won_back(spark):
    """180 days are no gap, 181 are; two orders on one day are one return."""
    dates = ["2023-01-01", "2023-06-30", "2023-12-28", "2023-12-28", "2024-12-31"]
    orders = [order(i, d, d) for i, d in enumerate(dates, 1)] + [order(9, "2024-12-30", "2024-12-31", "returned")]
    lines = [line(i, i, 1, i, "1.00") for i in (1, 2, 3, 4, 5, 9)]
    got = customers.reactivations(star(spark, orders=orders, lines=lines))
    assert rows(got) == expect((2023, 12, 1, 7), (2024, 12, 1, 5))
