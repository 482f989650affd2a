"""How likely users are to come back, learned from what earlier users did."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.activity import user_active_dates

#: Widths in days of the spans before a day over which active days are counted.
SPANS = (1, 3, 7, 14)


def _habits(dates: Column, day: Column) -> dict[str, Column]:
    """What a user's active dates up to ``day`` say: days in recent spans, days since the last one, and share of days since the first."""
    known = F.filter(dates, lambda d: d <= day)
    age = F.datediff(day, F.array_min(known)) + 1
    recent = {f"last_{n}": F.size(F.filter(known, lambda d, n=n: d > F.date_sub(day, n))) for n in SPANS}
    return recent | {
        "idle": F.log1p(F.datediff(day, F.array_max(known))),
        "age": F.log(age),
        "share": (F.size(known) + 0.5) / (age + 1),
    }


def _returns(dates: Column, day: Column, within: int) -> Column:
    return F.exists(dates, lambda d: (d > day) & (d <= F.date_add(day, within)))


def return_forecast(active: DataFrame, day: dt.date, within: int = 7, user: str = "user_id") -> DataFrame:
    """(user, p_return, was_active) of every user active until ``day``.

    p_return estimates whether the user is active in the ``within`` days after ``day``; was_active says whether it was so.
    A logistic regression learns from the same users as they stood ``within`` days before ``day``, and from what they did since;
    nothing later is used. While there is nothing to learn from, all get 0.5, and where all did the same, the
    share that returned, drawn towards 0.5 by two more users.
    """
    users = user_active_dates(active, user).where(F.array_min("dates") <= F.lit(day))

    def stood(on: dt.date, *more: Column) -> DataFrame:
        habits = [c.cast("double").alias(name) for name, c in _habits(F.col("dates"), F.lit(on)).items()]
        returned = _returns(F.col("dates"), F.lit(on), within)
        return users.where(F.array_min("dates") <= F.lit(on)).select(*more, *habits, returned.alias("was_active"))

    lesson = stood(day - dt.timedelta(days=within)).withColumn("label", F.col("was_active").cast("double"))
    now = stood(day, F.col(user))
    seen, returned = lesson.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if returned in (0, seen):
        return now.select(user, F.lit((returned + 1) / (seen + 2)).alias("p_return"), "was_active")
    vectors = VectorAssembler(inputCols=[c for c in now.columns if c not in (user, "was_active")], outputCol="habits")
    model = LogisticRegression(featuresCol="habits", regParam=0.001).fit(vectors.transform(lesson))
    return model.transform(vectors.transform(now)).select(user, vector_to_array("probability")[1].alias("p_return"), "was_active")
