import pytest

from tillstar.plans import customers, customers_sql, sales, sales_sql
from tests.sql_compare import assert_matches

SALES = ["monthly_revenue_by_category", "revenue_rollup_calendar", "top_products_per_category",
         "running_revenue_ytd", "daily_revenue_moving_average", "iso_week_revenue", "month_over_month_growth",
         "yoy_growth_by_category", "discount_band_impact", "negative_margin_products", "product_return_rate",
         "channel_status_mix", "supplier_performance", "basket_size_distribution", "orders_without_lines",
         "products_never_sold", "line_price_drift", "late_arriving_lines", "order_status_transitions",
         "order_totals", "payment_method_mix", "category_label_variants", "supplier_cost_drift"]
CUSTOMERS = ["customer_lifetime_value", "customer_cohort_retention", "monthly_active_customers",
             "repeat_purchase_rate", "customer_rfm_scores", "revenue_pareto_customers",
             "customers_without_purchases", "duplicate_customer_emails", "city_revenue",
             "customer_segment_migration"]


@pytest.mark.parametrize("name", SALES)
def test_sales_analysis_matches_sql(spark, odd, name):
    assert_matches(getattr(sales, name)(spark, odd), odd, getattr(sales_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", CUSTOMERS)
def test_customer_analysis_matches_sql(spark, odd, name):
    assert_matches(getattr(customers, name)(spark, odd), odd, getattr(customers_sql, name.upper() + "_SQL"))


def test_city_key_ignores_case_spaces_and_accent_form(spark):
    import unicodedata
    from tests import fixtures
    from tillstar.plans.model import Star
    composed = "Bogotá"
    decomposed = unicodedata.normalize("NFD", composed)
    customers = [
        (1, "Ana", "Ruiz", "a@example.com", composed, "Retail", "2020-03-01"),
        (2, "Kai", "Lund", "k@example.com", f"  {decomposed.upper()} ", "Wholesale", "2021-07-15"),
        (3, "Ana", "Ruiz", "r@example.com", "bogotá", "Retail", "2021-12-31"),
        (4, "Noor", "Haddad", "n@example.com", None, "Online", "2020-01-01"),
    ]
    orders = [(10, 1, "2022-01-01", "completed", "online", "cash"), (11, 2, "2022-01-03", "completed", "store", "cash"),
              (12, 3, "2022-01-04", "completed", "store", "cash"), (13, 4, "2022-01-05", "completed", "store", "cash")]
    lines = [(1, 10, 1, "1", "10.00", "0"), (2, 11, 1, "1", "10.00", "0"), (3, 12, 1, "1", "10.00", "0"),
             (4, 13, 1, "1", "10.00", "0")]
    star = Star(fixtures.extracts(spark, customers=customers, orders=orders, lines=lines))
    from tillstar.plans.customers import city_revenue_of
    out = {r.city_key: (r.customers, r.orders) for r in city_revenue_of(star).collect()}
    assert out == {"bogotá": (3, 3), None: (1, 1)}
