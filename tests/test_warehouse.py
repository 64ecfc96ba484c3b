import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tillstar.plans import warehouse
from tillstar.plans.model import Star
from tillstar.schemas import SOURCES
from tillstar.session import checkpoint_root


def counts(df, value="rows"):
    return {r.table_name: r[value] for r in df.collect()}


def test_clean_refresh_publishes_all_tables(spark, scratch):
    star = Star(fixtures.extracts(spark))
    out = warehouse.full_refresh(star, scratch)
    assert counts(out) == {"dim_date": 6, "dim_customer": 4, "dim_product": 3, "dim_channel": 3, "fact_sales": 7}
    assert all(r.loaded for r in out.collect())
    stored = warehouse.read_warehouse(spark, scratch)
    assert stored["fact_sales"].exceptAll(star.fact_sales).count() == 0
    assert star.fact_sales.exceptAll(stored["fact_sales"]).count() == 0


@pytest.mark.parametrize("change", ["segment", "blank_segment", "quantity", "date", "unknown_product"])
def test_gate_refuses_and_keeps_previous_warehouse(spark, scratch, change):
    warehouse.full_refresh(Star(fixtures.extracts(spark)), scratch)
    before = warehouse.published_version(spark, scratch)
    customers, orders, lines = list(fixtures.CUSTOMERS), list(fixtures.ORDERS), list(fixtures.LINES)
    if change == "segment":
        customers[3] = (*customers[3][:5], "VIP", customers[3][6])
    elif change == "blank_segment":
        customers[3] = (*customers[3][:5], "", customers[3][6])
    elif change == "quantity":
        lines[0] = (*lines[0][:3], "two", *lines[0][4:])
    elif change == "date":
        orders[0] = (*orders[0][:2], "2022-1-3", *orders[0][3:])
    else:
        lines[0] = (lines[0][0], lines[0][1], 77, *lines[0][3:])
    out = warehouse.full_refresh(Star(fixtures.extracts(spark, customers=customers, orders=orders, lines=lines)),
                                 scratch)
    assert not any(r.loaded for r in out.collect()) and set(counts(out).values()) == {0}
    assert warehouse.published_version(spark, scratch) == before


def test_orphan_with_bad_quantity_does_not_gate(spark, scratch):
    lines = list(fixtures.LINES)
    lines[7] = (*lines[7][:3], "two", *lines[7][4:])
    out = warehouse.full_refresh(Star(fixtures.extracts(spark, lines=lines)), scratch)
    assert all(r.loaded for r in out.collect())


def test_quarantine_sets_bad_rows_aside(spark, scratch):
    customers = list(fixtures.CUSTOMERS)
    customers[2] = (*customers[2][:5], "VIP", customers[2][6])
    star = Star(fixtures.extracts(spark, customers=customers))
    out = {r.table_name: (r.loaded_rows, r.quarantined_rows) for r in warehouse.quarantine_refresh(star, scratch).collect()}
    assert out["dim_customer"] == (3, 1)
    assert out["fact_sales"] == (6, 2)
    assert out["dim_date"] == (6, 0) and out["dim_channel"] == (3, 0)


def test_quarantine_accounts_for_every_line(spark, odd, scratch):
    star = Star.load(spark, odd)
    out = {r.table_name: (r.loaded_rows, r.quarantined_rows) for r in warehouse.quarantine_refresh(star, scratch).collect()}
    assert sum(out["fact_sales"]) == star.typed_lines.count()


def test_restart_after_stop_matches_uninterrupted_run(spark, scratch):
    star = Star(fixtures.extracts(spark))
    out = warehouse.restart_after_stop(star, os.path.join(scratch, "a"), os.path.join(scratch, "b"), mode="gated")
    assert all(r.same_content for r in out.collect())
    assert counts(out)["fact_sales"] == 7


def test_restart_stores_the_sales_lines_once(spark, scratch):
    """Beside the published facts, no run leaves another copy of the lines behind."""
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "tillstar-runs"
    before = set(folder.glob("*"))
    warehouse.restart_after_stop(Star(fixtures.extracts(spark)), f"{scratch}/a", f"{scratch}/b")
    left = {p.name.rsplit("-", 1)[0]: spark.read.parquet(str(p)).count() for p in set(folder.glob("*")) - before}
    assert [name for name, rows in left.items() if rows >= 7] == ["order-lines"]
    assert len([p for p in set(folder.glob("*")) - before if p.name.startswith("order-lines")]) == 1


def test_partitioned_layout_keeps_null_and_empty_status(spark, scratch):
    orders = list(fixtures.ORDERS)
    orders[0] = (*orders[0][:3], None, *orders[0][4:])
    orders[1] = (*orders[1][:3], "", *orders[1][4:])
    star = Star(fixtures.extracts(spark, orders=orders))
    path = os.path.join(scratch, "fact")
    warehouse.write_fact(star.fact_sales, path)
    for status in [None, "", "completed", "returned"]:
        back = warehouse.read_fact(spark, path, status, any_status=False)
        expected = star.fact_sales.where(F.col("status").eqNullSafe(F.lit(status)))
        assert back.count() == expected.count() > 0
        assert back.exceptAll(expected).count() == 0
    plan = warehouse.read_fact(spark, path, "completed", any_status=False)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(status_slice" in plan


def test_the_fact_is_written_without_another_copy_of_its_lines(spark, scratch):
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "tillstar-runs"
    before = set(folder.glob("*"))
    fact = Star(fixtures.extracts(spark)).fact_sales
    warehouse.write_fact(fact, f"{scratch}/fact")
    assert set(folder.glob("*")) == before
    assert [r.sale_id for r in warehouse.read_fact(spark, f"{scratch}/fact").orderBy("order_item_id").collect()] == [*range(1, 8)]
    fact.collect()
    assert "ReusedExchange" in fact._jdf.queryExecution().executedPlan().toString()


def test_stored_facts_are_compressed_well(spark, scratch):
    warehouse.quarantine_refresh(Star(fixtures.extracts(spark)), scratch)
    files = [*Path(scratch).glob("tables/*/fact_sales/*/*.parquet")]
    assert files and all(p.name.endswith(".zstd.parquet") for p in files)


def test_csv_roundtrip_is_lossless(spark, odd, scratch):
    out = warehouse.csv_roundtrip(Star.load(spark, odd), scratch)
    for r in out.collect():
        assert r.mismatched_rows == 0 and r.rows_read == r.rows_written > 0


def test_changed_rows_are_counted_and_equal_tables_not_shuffled(spark, monkeypatch):
    rows = [("a", "1"), ("a", "1"), ("b", ""), ("", "b"), ("c", "3")]
    table = spark.createDataFrame(rows, "x string, y string")
    changed = spark.createDataFrame([("a", "1"), ("b", ""), ("", "b"), ("c", "4")], table.schema)
    assert warehouse.compare_rows(table, changed) == (5, 4, 2)
    assert warehouse.compare_rows(table, table.limit(0)) == (5, 0, 5)
    monkeypatch.setattr(type(table), "exceptAll", None)
    assert warehouse.compare_rows(table, spark.createDataFrame(rows[::-1], table.schema)) == (5, 5, 0)


def test_an_export_replaces_the_one_before(spark, scratch):
    for value in ("old", "new"):
        warehouse.export_tables({"notes": spark.createDataFrame([(1, value)], "id long, note string")}, scratch)
    assert [tuple(r) for r in warehouse.read_export(spark, scratch, "notes", ["note", "id"]).collect()] == [("new", "1")]


def test_view_catalog_counts(spark):
    star = Star(fixtures.extracts(spark))
    tables = {"dim_date": star.dim_date, "fact_sales": star.fact_sales}
    assert {r.view_name: r.rows for r in warehouse.view_catalog(spark, tables).collect()} == {
        "dim_date": 6, "fact_sales": 7}
    assert spark.sql("SELECT count(*) FROM fact_sales WHERE status = 'completed'").first()[0] == 5


def test_absent_discount_column_defaults_to_zero(spark):
    from tillstar.plans import quality
    from tillstar.sources.extracts import extracts_from_frames
    base = fixtures.extracts(spark)
    ex = extracts_from_frames(base.customers, base.products, base.orders, base.order_items.drop("discount"))
    star = Star(ex)
    assert {r.discount for r in star.fact_sales.collect()} == {0}
    rules = {r.rule: r.rows for r in quality.lookup_defaults(star).collect()}
    assert rules["default_discount_zero"] == 7


def test_other_missing_columns_refuse_the_read(spark):
    from tillstar.sources.extracts import extracts_from_frames
    base = fixtures.extracts(spark)
    with pytest.raises(ValueError, match="quantity"):
        extracts_from_frames(base.customers, base.products, base.orders, base.order_items.drop("quantity"))


def test_channel_seeding_is_repeatable(spark, scratch):
    star = Star(fixtures.extracts(spark))
    warehouse.full_refresh(star, scratch)
    warehouse.full_refresh(Star(fixtures.extracts(spark)), scratch)
    channels = warehouse.read_warehouse(spark, scratch)["dim_channel"]
    assert channels.count() == 3 and channels.select("channel_name").distinct().count() == 3


@pytest.mark.parametrize("change", ["first_name", "impossible_date", "product_category"])
def test_more_gate_refusals(spark, scratch, change):
    customers, orders, products = list(fixtures.CUSTOMERS), list(fixtures.ORDERS), list(fixtures.PRODUCTS)
    if change == "first_name":
        customers[0] = (customers[0][0], None, *customers[0][2:])
    elif change == "impossible_date":
        orders[2] = (*orders[2][:2], "2022-02-30", *orders[2][3:])
    else:
        products[1] = (*products[1][:2], None, *products[1][3:])
    out = warehouse.full_refresh(Star(fixtures.extracts(spark, customers=customers, orders=orders,
                                                        products=products)), scratch)
    assert not any(r.loaded for r in out.collect())
    assert warehouse.published_version(spark, scratch) is None


def test_clean_extracts_leave_an_empty_quarantine(spark, scratch):
    star = Star(fixtures.extracts(spark, lines=fixtures.LINES[:7]))
    out = warehouse.quarantine_refresh(star, scratch)
    assert set(counts(out, "quarantined_rows").values()) == {0}
    assert counts(out, "loaded_rows")["fact_sales"] == 7


def test_refresh_without_any_known_order(spark, scratch):
    out = warehouse.full_refresh(Star(fixtures.extracts(spark, lines=fixtures.LINES[7:])), scratch)
    assert counts(out)["fact_sales"] == 0
    assert warehouse.read_warehouse(spark, scratch)["fact_sales"].count() == 0


def test_held_lines_keep_their_whole_source_row(spark):
    customers = [(*fixtures.CUSTOMERS[0][:5], "VIP", "2020-03-01"), *fixtures.CUSTOMERS[1:]]
    _, held = warehouse.quarantine_split(Star(fixtures.extracts(spark, customers=customers)))
    row = json.loads(held.where("table_name = 'fact_sales' and row_no = 200").first().source_row)
    assert (row["quantity"], row["unit_price"], row["discount"]) == ("3", "19.99", "0.05")


def test_csv_extracts_load_by_header(spark, scratch):
    extracts = fixtures.extracts(spark)
    names = {"customers": "shop_customers", "products": "shop_products", "orders": "shop_orders",
             "order_items": "shop_order_lines"}
    for name, df in extracts.by_name().items():
        warehouse.export_csv(df, f"{scratch}/{names[name]}.csv", df.columns[::-1])
    loaded = warehouse.load_from_csv(spark, scratch)
    assert loaded.exceptAll(Star(extracts).fact_sales.select(loaded.columns)).isEmpty() and loaded.count() == 7


def test_compressed_csv_extracts_load_alike(spark, scratch):
    extracts = fixtures.extracts(spark)
    for name, df in extracts.by_name().items():
        warehouse.export_csv(df, f"{scratch}/{SOURCES[name][0]}.csv", df.columns, "gzip")
    assert [*Path(scratch).glob("shop_orders.csv/*.csv.gz")]
    loaded = warehouse.load_from_csv(spark, scratch)
    assert loaded.exceptAll(Star(extracts).fact_sales.select(loaded.columns)).isEmpty() and loaded.count() == 7
