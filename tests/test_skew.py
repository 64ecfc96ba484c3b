"""Results stay exact when one key or one group of copies dominates."""

import datetime as dt

from pyspark.sql import functions as F

from tests import fixtures
from tillstar.operators.keys import dense_sequence, range_sequence, running_total
from tillstar.plans import sales
from tillstar.plans.model import Star
from tillstar.sources.extracts import extracts_from_frames

T0 = dt.datetime(2024, 12, 31, 2, 0)


def skewed_star(spark, copies=400, orders=300):
    # made-up extracts: customer 1 places almost every order, product 1 is on
    # almost every line, and line row 1 is re-sent `copies` times
    customers = spark.createDataFrame(
        [(c, f"F{c}", f"L{c}", None, "Oslo", "Retail", "2020-01-01", T0, c) for c in range(1, 4)],
        fixtures.C_SCHEMA)
    products = spark.createDataFrame(
        [(p, f"P{p}", "Home", "10.00", "4.00", "S1", T0, p) for p in range(1, 4)], fixtures.P_SCHEMA)
    order_rows = [(o, 1 if o % 10 else 2, "2024-03-01", "completed", "online", "cash", T0, o)
                  for o in range(1, orders + 1)]
    line_rows = [(o * 10, o, 1 if o % 7 else 2, "2", "10.00", "0", T0, 1000 + o) for o in range(1, orders + 1)]
    line_rows += [(5, 1, 1, "1", "10.00", "0", T0, 1)] * copies
    return Star(extracts_from_frames(customers, products,
                                     spark.createDataFrame(order_rows, fixtures.O_SCHEMA),
                                     spark.createDataFrame(line_rows, fixtures.L_SCHEMA)))


def test_dense_numbering_with_one_hot_leading_value(spark):
    rows = [(1, i) for i in range(5000)] + [(2, i) for i in range(10)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    out = dense_sequence(df, ["k", "v"], "n").orderBy("n").collect()
    assert [r.n for r in out] == list(range(1, 5011))
    assert [(r.k, r.v) for r in out] == sorted(rows)


def test_running_total_matches_prefix_sums(spark):
    rows = [(i, i % 13) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(5)
    out = running_total(df, ["k"], "v", "pos", "cum").orderBy("pos").collect()
    acc, expected = 0, []
    for _k, v in sorted(rows):
        acc += v
        expected.append(acc)
    assert [r.cum for r in out] == expected


def test_status_transitions_with_many_versions_of_one_order(spark):
    base = fixtures.extracts(spark)
    statuses = ["completed", "returned"] * 150
    versions = spark.createDataFrame(
        [(10, 1, "2022-01-01", s, "online", "cash", T0 + dt.timedelta(minutes=i), 10_000 + i)
         for i, s in enumerate(statuses)], fixtures.O_SCHEMA)
    ex = base.__class__(base.customers, base.products, base.orders.unionByName(versions), base.order_items)
    star = Star(ex)
    assert star.distinct_orders.where(F.col("order_id") == 10).count() == 301
    out = {(r.from_status, r.to_status): r.transitions for r in sales.status_transitions(star).collect()}
    assert out[("returned", "completed")] == 149
    assert out[("completed", "returned")] == 150


def test_components_on_a_long_chain(spark):
    from tillstar.operators.baskets import connected_components
    n = 200
    nodes = spark.createDataFrame([(i,) for i in range(n)] + [(1000,), (1001,)], "id long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)] + [(1001, 1000)], "src long, dst long")
    out = {r.id: r.component_id for r in connected_components(nodes, edges).collect()}
    assert all(out[i] == 0 for i in range(n)) and out[1000] == out[1001] == 1000


def test_numbering_without_a_stored_copy(spark):
    rows = [(None, 1), (None, 2), *((i % 977, i) for i in range(3000)), (2 ** 60, 5)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    out = range_sequence(df, ["k", "v"], "n").orderBy("n").collect()
    assert [r.n for r in out] == list(range(1, 3004))
    assert [(r.k, r.v) for r in out] == sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert range_sequence(df.limit(0), ["k", "v"], "n").count() == 0
