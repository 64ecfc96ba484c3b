"""A warehouse kept up to date batch by batch equals one built at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tests.sql_compare import normalized
from tillstar import schemas
from tillstar.plans import upkeep
from tillstar.plans.model import Star
from tillstar.sources.extracts import Extracts

DAY = dt.timedelta(days=1)
T = dt.datetime(2025, 1, 1)


def assert_equals_rebuild(tables, star):
    for name in ("dim_date", "dim_customer", "dim_product", "dim_channel"):
        assert normalized(tables[name].collect()) == normalized(getattr(star, name).collect()), name
    columns = [c for c in schemas.FACT_COLUMNS if c != "sale_id"]
    fact = tables["fact_sales"]
    assert normalized(fact.select(*columns).collect()) == normalized(star.sales_lines.select(*columns).collect())
    assert fact.select("sale_id").distinct().count() == fact.count()


@pytest.mark.parametrize("shares", [[], [0.5], [0.1, 0.11, 0.7]])
def test_any_cuts_give_the_same_tables(spark, odd, scratch, shares):
    star = Star.load(spark, odd)
    first, last = star.extracts.orders.agg(F.min("extracted_at"), F.max("extracted_at")).first()
    warehouse = upkeep.refresh_at(star.extracts, scratch, [first + (last - first) * s for s in shares], span=500_000)
    assert_equals_rebuild(warehouse.tables(), star)


def dated(spark):
    """The sales fixture: order 13 comes two days after its line, order 10 is
    returned later, product 2 is re-costed, customer 1 moves, product 3 comes last."""
    base = fixtures.extracts(spark)

    def at(df, when):
        return df.withColumn("extracted_at", when)

    late = F.when(F.col("order_id") == 13, F.lit(T + 2 * DAY)).otherwise(F.lit(T))
    orders = at(base.orders, late).unionByName(spark.createDataFrame(
        [(10, 1, "2022-01-01", "returned", "online", "cash", T + 3 * DAY, 5000)], fixtures.O_SCHEMA))
    products = at(base.products, F.when(F.col("product_id") == 3, F.lit(T + 6 * DAY)).otherwise(F.lit(T))).unionByName(
        spark.createDataFrame([(2, "Atlas", "Books", "19.99", "12.00", "S2", T + 4 * DAY, 6000)], fixtures.P_SCHEMA))
    customers = at(base.customers, F.lit(T)).unionByName(spark.createDataFrame(
        [(1, "Ana", "Ruiz", None, "Lima", "Retail", "2020-03-01", T + 5 * DAY, 7000)], fixtures.C_SCHEMA))
    return Extracts(customers, products, orders, at(base.order_items, F.lit(T)))


def test_each_day_its_own_batch(spark, scratch):
    extracts = dated(spark)
    warehouse = upkeep.GrowingWarehouse(spark, scratch, span=2)
    waiting = []
    for day in range(1, 8):
        assert warehouse.apply(extracts, T + day * DAY) == (day != 2)
        before = warehouse.version().name
        assert not warehouse.apply(extracts, T + day * DAY)
        assert warehouse.version().name == before
        waiting.append(warehouse.tables()["fact_sales"].where("order_id = 13").count())
    assert waiting == [0, 0, 1, 1, 1, 1, 1]
    assert_equals_rebuild(warehouse.tables(), Star(extracts))
    sales = {r.order_item_id: r for r in upkeep.sales_with_names(warehouse.tables()).collect()}
    assert (sales[1].status, sales[1].city, sales[2].unit_cost, sales[3].category) == ("returned", "Lima", 12, "Home")
    assert sales[5].full_date == dt.date(2024, 12, 30) and sales[5].channel_name == "online"


def test_rows_applied_before_change_nothing(spark, scratch):
    extracts = dated(spark)
    warehouse = upkeep.refresh_at(extracts, scratch, [T + 3 * DAY])
    first = warehouse.version()
    second = warehouse.apply_rows(extracts)
    assert_equals_rebuild(warehouse.tables(), Star(extracts))
    assert second.applied == first.applied
    assert warehouse.changes(first, second).count() == 0


def test_a_small_batch_rewrites_only_its_buckets(spark, scratch):
    extracts = dated(spark)
    warehouse = upkeep.GrowingWarehouse(spark, scratch, span=2)
    warehouse.apply(extracts, T + 3 * DAY)
    old = warehouse.version()
    warehouse.apply(extracts, T + 4 * DAY)  # order 10 is returned
    new = warehouse.version()
    moved = {key for key in {*old.folders, *new.folders} if old.folders.get(key) != new.folders.get(key)}
    assert moved == {("orders", 5), ("fact_sales", 5), ("dim_date", 20220101 // 2)}
    files = new.read("fact_sales", [5]).inputFiles()
    assert files and all("/fact_sales/bucket=5/" in f for f in files)
    got = sorted((r.order_item_id, r.status, r.change) for r in warehouse.changes(old, new).collect())
    assert got == [(1, "completed", "removed"), (1, "returned", "added"), (2, "completed", "removed"), (2, "returned", "added")]


def test_a_batch_that_stops_leaves_the_published_tables(spark, scratch, monkeypatch):
    extracts = dated(spark)
    warehouse = upkeep.GrowingWarehouse(spark, scratch)
    warehouse.apply(extracts, T + 3 * DAY)
    before = normalized(warehouse.tables()["fact_sales"].collect())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(upkeep.Version, "publish", stop)
        with pytest.raises(RuntimeError):
            warehouse.apply(extracts)
    assert normalized(warehouse.tables()["fact_sales"].collect()) == before
    assert warehouse.apply(extracts)
    assert_equals_rebuild(warehouse.tables(), Star(extracts))


def test_no_rows(spark, scratch):
    empty = Extracts(**{name: df.where("false") for name, df in fixtures.extracts(spark).by_name().items()})
    assert upkeep.even_cuts(empty, 2) == []
    warehouse = upkeep.refresh_at(empty, scratch, [])
    assert all(df.count() == 0 for df in warehouse.tables().values())


def test_changed_dates_are_those_of_the_changes(spark, scratch):
    warehouse = upkeep.GrowingWarehouse(spark, scratch, span=20)
    rows = fixtures.extracts(spark)
    versions = [warehouse.version()]
    for orders in (rows.orders.where("order_id < 40"), rows.orders):
        versions.append(warehouse.apply_rows(rows.__class__(rows.customers, rows.products, orders, rows.order_items)))
    for since, until in zip(versions, versions[1:]):
        expected = {r.date_id for r in warehouse.changes(since, until).collect()}
        dates = [r.date_id for r in warehouse.changed_dates(since, until).collect()]
        assert set(dates) == expected and len(dates) == len(expected)


def test_a_batch_writes_only_what_it_brings_and_changes(spark, scratch):
    """All orders share a bucket; one is returned, then a product is re-costed."""
    extracts = dated(spark)
    warehouse = upkeep.GrowingWarehouse(spark, scratch)
    warehouse.apply(extracts, T + 3 * DAY)
    written = []
    for day in (4, 5):
        warehouse.apply(extracts, T + day * DAY)
        now = warehouse.version()
        rows = now.read("fact_sales").where(F.col("version") == now.number)
        written.append(sorted(r.order_item_id for r in rows.collect()))
    assert written == [[1, 2], [2, 5]]
    costs = {r.order_item_id: r.unit_cost for r in warehouse.tables()["fact_sales"].collect()}
    assert len(costs) == 7 and costs[2] == costs[5] == 12
