"""Which customers are likely to come back."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.runtime import materialize

RECENT_DAYS = (30, 90, 365)   # spans whose orders count apart from all orders


def _midnight(day: dt.date) -> F.Column:
    return F.lit(day).cast("timestamp_ntz")


def order_habits(guest_order: DataFrame, day: dt.date, days: int) -> DataFrame:
    """Each customer with an order before `day`: the logarithms of how many there were, in all and
    lately, and whether one follows within `days` days."""
    time = F.col("order_time")
    before = time < _midnight(day)
    since = {f"last_{n}": before & (time >= _midnight(day - dt.timedelta(days=n))) for n in RECENT_DAYS}
    counts = [F.log1p(F.count_if(c)).alias(name) for name, c in ({"ever": before} | since).items()]
    returned = F.max((~before & (time < _midnight(day + dt.timedelta(days=days)))).cast("double")).alias("returned")
    return guest_order.where(time.isNotNull()).groupBy("customer_id").agg(*counts, returned).where("ever > 0")


def predict_returning_customers(guest: DataFrame, guest_order: DataFrame, first_day: dt.date, days: int = 30) -> DataFrame:
    """customer_id and return_probability: the chance of an order within `days` days from `first_day`.

    One row per customer with an order before that day. A logistic regression learns from the
    `days` days before it how order counts up to then went with coming back; later orders are
    never read. If nobody had ordered by then, there is nothing to learn and everyone gets one half.
    """
    earlier = guest_order.where(F.col("order_time") < _midnight(first_day))
    # orders are counted before the join, as one customer may have a large share of them
    habits = lambda day: order_habits(earlier, day, days).join(guest.select("customer_id"), "customer_id", "left_semi")
    features = VectorAssembler(inputCols=["ever", *[f"last_{n}" for n in RECENT_DAYS]], outputCol="features")
    past = features.transform(materialize(habits(first_day - dt.timedelta(days=days))))
    now = features.transform(habits(first_day))
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("return_probability"))
    model = LogisticRegression(labelCol="returned", family="binomial", regParam=1e-4).fit(past)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("return_probability"))
