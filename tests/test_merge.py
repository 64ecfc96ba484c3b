import datetime as dt

from pyspark.sql import functions as F

from tests import fixtures
from tests.sql_compare import assert_matches, normalized
from tillstar.plans import merge, merge_sql
from tillstar.plans.model import Star


def test_customer_upsert_equals_full_dimension(spark, odd, scratch):
    star = Star.load(spark, odd)
    cutoff = merge.midpoint_cutoff(star.extracts.customers)
    out = merge.upsert_customers(star, scratch, cutoff)
    assert normalized(out.drop("change").collect()) == normalized(star.dim_customer.collect())
    kinds = {r.change for r in out.select("change").distinct().collect()}
    assert {"inserted", "updated", "kept"} <= kinds <= {"inserted", "updated", "unchanged", "kept"}


def test_customer_upsert_change_kinds(spark, scratch):
    late = dt.datetime(2025, 1, 5)
    customers = fixtures.CUSTOMERS[:3]
    star = Star(fixtures.extracts(spark, customers=customers))
    extra = spark.createDataFrame(
        [(2, "Kai", "Lund", None, "Oslo", "Wholesale", "2021-07-15", late, 1000),
         (3, "Ana", "Ruiz", "ana2@example.com", "Quito", "Retail", "2021-12-31", late, 1100),
         (5, "Lea", "Moe", "lea@example.com", "Lima", "Online", "2024-12-01", late, 1200)], fixtures.C_SCHEMA)
    star = Star(star.extracts.__class__(star.extracts.customers.unionByName(extra), star.extracts.products,
                                        star.extracts.orders, star.extracts.order_items))
    out = {r.customer_id: (r.change, r.email) for r in merge.upsert_customers(star, scratch, late).collect()}
    assert out == {1: ("kept", "ana@example.com"), 2: ("updated", None), 3: ("unchanged", "ana2@example.com"),
                   5: ("inserted", "lea@example.com")}


def test_product_upsert_equals_full_dimension(spark, odd, scratch):
    star = Star.load(spark, odd)
    out = merge.upsert_products(star, scratch, merge.midpoint_cutoff(star.extracts.products))
    assert normalized(out.drop("change").collect()) == normalized(star.dim_product.collect())


def test_a_merge_leaves_the_other_dimension_in_place(spark, scratch):
    star = Star(fixtures.extracts(spark))
    merge.upsert_products(star, scratch, fixtures.T0)
    merge.upsert_customers(star, scratch, fixtures.T0)
    store = merge.TableStore(spark, scratch)
    assert (store.read("dim_product").count(), store.read("dim_customer").count(), store.read("other")) == (3, 4, None)


def test_status_merge_matches_sql(spark, odd, scratch):
    assert_matches(merge.status_merge(Star.load(spark, odd), scratch), odd, merge_sql.FACT_STATUS_MERGE_SQL)


def test_incremental_load_matches_full_fact(spark, odd, scratch):
    out = merge.incremental_load(Star.load(spark, odd), scratch, batches=3)
    assert_matches(out.select(*merge.INCREMENTAL_COLUMNS), odd, merge_sql.FACT_INCREMENTAL_LOAD_SQL)


def test_incremental_per_extract_with_late_rows(spark, scratch):
    """Every extracted_at its own batch: a line before its order, a later
    status and a re-costed product."""
    base = Star(fixtures.extracts(spark)).extracts
    t = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    lines = base.order_items.withColumn("extracted_at", F.when(F.col("order_id") == 13, F.lit(t[0]))
                                        .otherwise(F.lit(t[1])))
    orders = base.orders.withColumn("extracted_at", F.when(F.col("order_id") == 13, F.lit(t[2]))
                                    .otherwise(F.lit(t[1])))
    later = spark.createDataFrame([(10, 1, "2022-01-01", "returned", "online", "cash", t[3], 5000)],
                                  fixtures.O_SCHEMA)
    recost = spark.createDataFrame([(2, "Atlas, 2nd ed.", "Books", "19.99", "12.00", "S2", t[4], 6000)],
                                   fixtures.P_SCHEMA)
    ex = base.__class__(base.customers, base.products.unionByName(recost), orders.unionByName(later), lines)
    loader = merge.IncrementalLoader(spark, scratch)
    for cut in t:
        loader.apply(ex, cut)
        loader.apply(ex, cut)
    assert not loader.apply(ex)
    expected = Star(ex).sales_lines.select(*merge.INCREMENTAL_COLUMNS)
    got = loader.fact()
    assert normalized(got.collect()) == normalized(expected.collect())
    assert {r.status for r in got.where("order_id = 10").collect()} == {"returned"}
    assert got.where("order_id = 13").count() == 1


def test_order_statuses_take_one_shuffle(spark):
    day = dt.datetime(2025, 1, 5)
    rows = [(1, None, 0, 1), (1, None, 1, 2), (2, None, 0, 3), (2, "returned", 1, 4), (3, "completed", 1, 6),
            (3, "returned", 0, 5), (3, "completed", 1, 6)]
    orders = spark.createDataFrame([(o, s, day + dt.timedelta(days=d), n) for o, s, d, n in rows],
                                   "order_id long, status string, extracted_at timestamp, row_no long")
    out = merge.order_statuses(orders)
    assert sorted(map(tuple, out.collect())) == [
        (1, None, None, 2, False), (2, "returned", None, 2, True), (3, "completed", "returned", 2, True)]
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1
