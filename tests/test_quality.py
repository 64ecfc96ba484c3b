import pytest

from tillstar.plans import quality, quality_sql
from tests.sql_compare import assert_matches

NAMES = ["dq_cast_failures", "dq_not_null", "dq_allowed_values", "dq_unique_keys", "dq_foreign_keys",
         "dq_orphan_lines", "etl_row_counts", "fact_lookup_defaults", "source_extract_profile"]


@pytest.mark.parametrize("name", NAMES)
def test_quality_matches_sql(spark, odd, name):
    assert_matches(getattr(quality, name)(spark, odd), odd, getattr(quality_sql, name.upper() + "_SQL"))


def test_row_count_law(spark, odd):
    rows = {(r.stage, r.table_name): r.rows for r in quality.etl_row_counts(spark, odd).collect()}
    assert rows[("extract", "order_items")] == (
        rows[("skipped_orphans", "order_items")] + rows[("skipped_malformed", "order_items")]
        + rows[("built", "fact_sales")])
    assert rows[("skipped_orphans", "order_items")] > 0 and rows[("skipped_malformed", "order_items")] > 0


def test_checks_fire_on_dirty_rows(spark, odd):
    cast = {(r.table_name, r.column_name): r.violations for r in quality.dq_cast_failures(spark, odd).collect()}
    assert cast[("shop_orders", "order_date")] > 0 and cast[("shop_order_lines", "quantity")] > 0
    allowed = {r.table_name: r.violations for r in quality.dq_allowed_values(spark, odd).collect()}
    assert allowed["dim_customer"] > 0 and allowed["dim_channel"] == 0
    fks = {r.column_name: r.violations for r in quality.dq_foreign_keys(spark, odd).collect()}
    assert fks["customer_id"] > 0 and fks["product_id"] > 0 and fks["date_id"] == 0 and fks["channel_id"] == 0
    assert quality.dq_orphan_lines(spark, odd).count() > 0
    unique = quality.dq_unique_keys(spark, odd).collect()
    assert all(r.duplicate_keys == 0 and r.extra_rows == 0 for r in unique)
