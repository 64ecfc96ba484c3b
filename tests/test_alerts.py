"""Missing and doubled days among made-up daily sales."""

import datetime as dt
import random

from tests import fixtures
from tillstar.plans import alerts
from tillstar.plans.model import Star

FIRST = dt.date(2023, 1, 2)


def series(level: float):
    """Two channels with busy weekends, growth, a busy December and noise."""
    rng = random.Random(11)
    for channel in (1, 3):
        for i in range(500):
            day = FIRST + dt.timedelta(days=i)
            mean = level * channel * (1 + i / 500) * (1.5 if day.weekday() >= 5 else 1) * (1.6 if day.month == 12 else 1)
            yield channel, day, max(0, round(rng.gauss(mean, mean ** 0.5)))


def found(spark, rows):
    daily = spark.createDataFrame([(*r, r[2]) for r in rows], "channel_id int, order_date date, lines long, net_revenue long")
    return [(r.full_date, r.channel_name, r.finding) for r in alerts.unusual_days(daily).collect()]


def test_normal_days_raise_no_alert(spark):
    assert found(spark, series(100)) == []
    assert found(spark, series(2)) == []


def test_missing_and_doubled_days(spark):
    missing, doubled = FIRST + dt.timedelta(days=200), FIRST + dt.timedelta(days=340)
    rows = [(c, d, 0 if d == missing else 2 * n if (c, d) == (3, doubled) else n) for c, d, n in series(100)]
    assert found(spark, rows) == [(missing, "online", "too few"), (missing, "store", "too few"), (doubled, "store", "too many")]


def test_days_without_sales_count_as_zero(spark):
    daily = {(r.channel_id, r.order_date): r.lines for r in alerts.daily_lines(Star(fixtures.extracts(spark))).collect()}
    assert daily[1, dt.date(2022, 1, 1)] == 2 and daily[1, dt.date(2022, 1, 2)] == 0
    assert len(daily) == 3 * ((dt.date(2024, 12, 30) - dt.date(2022, 1, 1)).days + 1)
