"""Physical plans keep the work in the JVM and avoid single-task steps."""

import re

import pytest

from tillstar.plans import model, quality, sales
from tillstar.plans.model import Star


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_numbering_has_no_global_window(spark, sf0001):
    plan = executed_plan(model.fact_sales(spark, sf0001))
    for line in plan.splitlines():
        if "Window [" in line:
            assert re.search(r"windowspecdefinition\(_part", line) or "_n" in line, line


def test_top_k_per_group_limits_before_shuffle(spark, sf0001):
    plan = executed_plan(sales.top_products_per_category(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [sales.monthly_revenue_by_category, sales.line_price_drift])
def test_products_are_looked_up_once(spark, sf0001, job):
    """One scan of the products, without the columns that no one asks for."""
    plan = executed_plan(job(spark, sf0001)).split("== Initial Plan ==")[0]
    scans = [line for line in plan.splitlines() if "FileScan" in line and "shop_products" in line]
    assert len(scans) == 1 and "product_name" not in scans[0] and "supplier" not in scans[0]


def test_lines_are_shuffled_once_for_the_fact(spark, sf0001):
    """Copies, orders and products are all found where the lines lie after one shuffle by order."""
    lines = Star.load(spark, sf0001).sales_lines
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\d+L?, \d+\), REPARTITION_BY_COL", plan)) == 1
    assert not re.search(r"Exchange hashpartitioning\((order_item_id|product_id#\d+L?, salt)", plan)


def test_a_large_catalog_is_met_by_parts(spark, sf0001, monkeypatch):
    expected = Star.load(spark, sf0001).sales_lines
    monkeypatch.setattr(model, "BROADCAST_PRODUCTS", 0)
    by_parts = Star.load(spark, sf0001).sales_lines
    assert "salt" in by_parts._jdf.queryExecution().executedPlan().toString()
    assert by_parts.count() == expected.count() and by_parts.exceptAll(expected).isEmpty()


def test_profile_counts_each_id_by_itself(spark, sf0001):
    assert "Expand" not in executed_plan(quality.source_extract_profile(spark, sf0001))
