"""Forecast of departures per station and day, learned from past demand.

A station's coming week is estimated in four ways from the four weeks before: its
daily mean, its mean over the last week, its mean on the same weekday, and its
daily mean scaled by how busy that weekday is in the whole system. How much each
estimate counts is learned from earlier weeks, where the outcome is known, by a
linear regression that falls back to the daily mean when there is little to learn.

Everything works on one row per station and day; trips are only read to count them.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 7
# Days that an estimate looks back on, and the number of earlier weeks to learn from.
HISTORY_DAYS = 28
TRAINING_WEEKS = 12

_ESTIMATES = ["last_week", "same_weekday", "scaled"]


def daily_demand(prepared: DataFrame) -> DataFrame:
    """``from_station_id, day, n``: departures per station and start day, both known."""
    known = prepared.where(F.col("from_station_id").isNotNull() & F.col("start_date").isNotNull())
    return known.groupBy("from_station_id", F.col("start_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def week_estimates(demand: DataFrame, start: date, weeks: int) -> DataFrame:
    """Estimates for the week from ``start`` and for ``weeks`` weeks before it, each from the days before that week.

    Returns ``ahead`` (weeks before ``start``), ``from_station_id, day, mean`` and the
    three other estimates, for stations with departures in the days looked back on.
    """
    back = F.datediff(F.lit(start), F.col("day"))  # 1 for the day before the week
    first = F.greatest(F.floor((back - 1) / WEEK) - (HISTORY_DAYS // WEEK - 1), F.lit(0))
    seen = demand.where((back > 0) & (back <= HISTORY_DAYS + WEEK * weeks)).select(
        "from_station_id", "n", back.alias("back"),
        F.explode(F.sequence(first, F.least(F.floor((back - 1) / WEEK), F.lit(weeks)))).alias("ahead"),
    )
    # Days before the week in question; the same weekday in it is a whole number of weeks later.
    before = F.col("back") - WEEK * F.col("ahead")
    weekday = F.pmod(-before, F.lit(WEEK))
    stations = seen.groupBy("ahead", "from_station_id").agg(
        F.sum("n").alias("total"), F.sum(F.when(before <= WEEK, F.col("n")).otherwise(0)).alias("latest"),
        F.array(*[F.sum(F.when(weekday == k, F.col("n")).otherwise(0)) for k in range(WEEK)]).alias("weekdays"),
    )
    system = stations.groupBy("ahead").agg(
        F.sum("total").alias("all"), F.array(*[F.sum(F.get("weekdays", F.lit(k))) for k in range(WEEK)]).alias("all_weekdays"),
    )
    rows = stations.join(F.broadcast(system), "ahead").select("*", F.posexplode("weekdays").alias("k", "on_weekday"))
    mean = F.col("total") / HISTORY_DAYS
    return rows.select(
        "ahead", "from_station_id", F.date_add(F.lit(start), (F.col("k") - WEEK * F.col("ahead")).cast("int")).alias("day"),
        mean.alias("mean"), (F.col("latest") / WEEK).alias("last_week"), (F.col("on_weekday") * WEEK / HISTORY_DAYS).alias("same_weekday"),
        (mean * WEEK * F.get("all_weekdays", F.col("k")) / F.col("all")).alias("scaled"),
    )


def learned_weights(estimates: DataFrame, demand: DataFrame) -> list:
    """How much each further estimate moves the forecast away from the daily mean."""
    known = estimates.where("ahead > 0").join(demand, ["from_station_id", "day"], "left")
    rows = known.select(
        (F.coalesce("n", F.lit(0)) - F.col("mean")).alias("label"), *[(F.col(c) - F.col("mean")).alias(c) for c in _ESTIMATES]
    )
    if rows.isEmpty():
        return [0.0] * len(_ESTIMATES)
    fit = LinearRegression(fitIntercept=False, regParam=0.01, solver="normal")
    return fit.fit(VectorAssembler(inputCols=_ESTIMATES, outputCol="features").transform(rows)).coefficients.tolist()


def forecast_week(demand: DataFrame, start: date) -> DataFrame:
    """``from_station_id, day, predicted`` for the week from ``start``, from earlier days only.

    Every station with an earlier departure is listed; without a recent one it gets 0.
    """
    past = demand.where(F.col("day") < F.lit(start))
    first = past.agg(F.min("day")).first()[0]
    whole = (start - first).days - HISTORY_DAYS if first else 0
    estimates = week_estimates(past, start, max(0, min(TRAINING_WEEKS, whole // WEEK)))
    moved = sum((w * (F.col(c) - F.col("mean")) for w, c in zip(learned_weights(estimates, past), _ESTIMATES)), F.col("mean"))
    days = F.explode(F.array(*[F.lit(start + timedelta(days=k)) for k in range(WEEK)])).alias("day")
    listed = past.select("from_station_id").distinct().select("from_station_id", days)
    expected = estimates.where("ahead = 0").select("from_station_id", "day", F.greatest(moved, F.lit(0.0)).alias("predicted"))
    return listed.join(expected, ["from_station_id", "day"], "left").fillna(0.0, ["predicted"])


def station_demand_forecast(demand: DataFrame) -> DataFrame:
    """Forecasts of the last known week (phase ``test``) and of the coming one (``future``).

    ``demand`` comes from ``daily_demand`` and is read several times. Returns ``phase,
    from_station_id, day, predicted, actual``; ``actual`` is null for the coming week.
    """
    last = demand.agg(F.max("day")).first()[0]
    if last is None:
        return demand.select(F.lit("test").alias("phase"), "from_station_id", "day", F.lit(0.0).alias("predicted"), F.col("n").alias("actual"))
    test = forecast_week(demand, last - timedelta(days=WEEK - 1)).join(demand, ["from_station_id", "day"], "left")
    future = forecast_week(demand, last + timedelta(days=1))
    shape = lambda phase, rows, actual: rows.select(F.lit(phase).alias("phase"), "from_station_id", "day", "predicted", actual.cast("bigint").alias("actual"))
    return shape("test", test, F.coalesce("n", F.lit(0))).union(shape("future", future, F.lit(None)))
