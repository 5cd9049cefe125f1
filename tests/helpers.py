"""Building small typed tables for hand-made test cases."""

import datetime as dt
from decimal import Decimal

from brigade.sources.schemas import SCHEMAS


def table(spark, name, rows):
    """A DataFrame of table `name` from tuples in column order."""
    return spark.createDataFrame(rows, SCHEMAS[name])


def request(seq, kind, body, path_id=None, actor=("employee", "Waiter", None), received=None):
    received = received or dt.datetime(2025, 1, 1, 12, 0) + dt.timedelta(minutes=seq)
    actor_type, role, level = actor
    return (seq, received, kind, path_id, body, actor_type, role, level)


def money(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))
