import pytest

from tillstar.plans import model, model_sql
from tests.sql_compare import assert_matches

CASES = [
    ("dim_date", model.dim_date, model_sql.DIM_DATE_SQL),
    ("dim_customer", model.dim_customer, model_sql.DIM_CUSTOMER_SQL),
    ("dim_product", model.dim_product, model_sql.DIM_PRODUCT_SQL),
    ("typed_order_lines", model.typed_order_lines, model_sql.TYPED_ORDER_LINES_SQL),
    ("fact_sales", model.fact_sales, model_sql.FACT_SALES_SQL),
    ("dedup_last_wins", model.dedup_last_wins, model_sql.DEDUP_LAST_WINS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, sf001, name, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_model_on_odd_rows(spark, odd, name, job, sql):
    assert_matches(job(spark, odd), odd, sql)
