"""Where bikes are and how many are needed, from prepared trips (``operators.trips.prepare_trips``).

Sweeps over time carry totals from one time range to the next instead of passing
all events through one window: every window here runs over a single day, over one
row per day, or over one bike's month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.times import trip_time


def peak_bikes_in_use(prepared: DataFrame) -> DataFrame:
    """``start_date, peak, peak_time``: the most trips under way at a moment when one starts.

    A trip is under way from its start to just before its end. Trips need two valid
    times in order; rows equal in trip, bike and times are one trip. ``peak_time`` is
    the earliest moment that reaches the day's peak.
    """
    trips = (
        prepared.select("trip_id", "bikeid", trip_time(F.col("start_time")).alias("start"), trip_time(F.col("end_time")).alias("end"))
        .where(F.col("end") > F.col("start")).distinct()
    )
    changes = trips.select(F.inline(F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")),
    )))
    # At most one row per second, so a day is at most 86,400 rows however many trips it has.
    moments = changes.groupBy("moment").agg(
        F.sum("change").alias("change"), F.max(F.col("change") > 0).alias("starts"),
    ).withColumn("day", F.to_date("moment"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("day").agg(F.sum("change").alias("net"))
    carried = days.select("day", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("day").orderBy("moment")
    under_way = moments.join(carried, "day").select(
        "day", "moment", "starts", (F.col("carried") + F.sum("change").over(so_far)).alias("n"),
    )
    best = F.min(F.struct((-F.col("n")).alias("order"), "moment", "n")).alias("best")
    return under_way.where("starts").groupBy("day").agg(best).select(
        F.col("day").alias("start_date"), F.col("best.n").alias("peak"), F.col("best.moment").alias("peak_time"),
    )


_TRIP_ORDER = ["start", "end", "from_station_id", "to_station_id"]


def bike_relocations(prepared: DataFrame) -> DataFrame:
    """``bikeid, moved_from, moved_to, left_at, found_at``: trips that start elsewhere than the bike's last one ended.

    Trips need a bike, both station ids and two valid times; repeated rows are one
    trip. A bike's trips follow each other by start, end and stations. They are
    compared within a month; the last trip of the month before is carried over.
    """
    trips = (
        prepared.select("bikeid", "from_station_id", "to_station_id",
                        trip_time(F.col("start_time")).alias("start"), trip_time(F.col("end_time")).alias("end"))
        .dropna().distinct().withColumn("month", F.trunc("start", "month"))
    )
    trip = F.struct(*_TRIP_ORDER)
    last = trips.groupBy("bikeid", "month").agg(F.max(trip).alias("last"))
    carried = last.select("bikeid", "month", F.lag("last").over(Window.partitionBy("bikeid").orderBy("month")).alias("carried"))
    previous = F.lag(trip).over(Window.partitionBy("bikeid", "month").orderBy(*_TRIP_ORDER))
    followed = trips.withColumn("previous", previous).join(carried, ["bikeid", "month"]).withColumn("previous", F.coalesce("previous", "carried"))
    return followed.where("previous.to_station_id != from_station_id").select(
        "bikeid",
        F.col("previous.to_station_id").alias("moved_from"), F.col("from_station_id").alias("moved_to"),
        F.col("previous.end").alias("left_at"), F.col("start").alias("found_at"),
    )


def route_trip_times(prepared: DataFrame) -> DataFrame:
    """``from_station_name, to_station_name, trips, median_duration, p90_duration`` per route.

    Percentiles are recorded values: the smallest that at least that share of the
    route's durations doesn't exceed. They come from counts of equal durations,
    so a busy route is summed in many tasks and leaves one row per distinct duration.
    """
    route = ["from_station_name", "to_station_name"]
    counts = prepared.groupBy(*route, "tripduration").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("tripduration").isNotNull(), F.col("n"))
    ranked = counts.select(
        *route, "tripduration", "n",
        F.sum(known).over(Window.partitionBy(*route)).alias("total"),
        F.sum(known).over(Window.partitionBy(*route).orderBy("tripduration")).alias("up_to"),
    )
    reaches = lambda percent: F.min(F.when(100 * F.col("up_to") >= percent * F.col("total"), F.col("tripduration")))
    return ranked.groupBy(*route).agg(
        F.sum("n").alias("trips"), reaches(50).alias("median_duration"), reaches(90).alias("p90_duration"),
    )


def rebalancing_plan(prepared: DataFrame) -> DataFrame:
    """``day, take_from, bring_to, bikes``: nightly moves after which every station has what it had in the morning.

    A trip belongs to its start day; rows equal in trip, start time and stations are
    one. Stations with more arrivals than departures give bikes, the others take
    them, both in order of how many; counted through in these orders, the nth bike
    given goes to the nth place lacking. Windows run over one day's stations.
    """
    trips = (
        prepared.where("start_date is not null and from_station_id is not null and to_station_id is not null")
        .select("trip_id", "start_time", F.col("start_date").alias("day"), "from_station_id", "to_station_id").distinct()
    )
    balance = trips.select("day", F.inline(F.array(
        F.struct(F.col("to_station_id").alias("station"), F.lit(1).alias("change")),
        F.struct(F.col("from_station_id").alias("station"), F.lit(-1).alias("change")),
    ))).groupBy("day", "station").agg(F.sum("change").alias("balance")).where("balance != 0")
    order = Window.partitionBy("day", "gives").orderBy(F.desc("n"), "station")
    counted = balance.select("day", "station", (F.col("balance") > 0).alias("gives"), F.abs("balance").alias("n"))
    counted = counted.withColumn("up_to", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    # Givers and takers cut the day's bikes into stretches. Each stretch between two neighbouring cuts moves
    # together, from the giver and to the taker whose own stretch ends there or next.
    ends = counted.groupBy("day", "up_to").agg(
        F.max(F.when(F.col("gives"), F.col("station"))).alias("giver"), F.max(F.when(~F.col("gives"), F.col("station"))).alias("taker"),
    )
    day = Window.partitionBy("day").orderBy("up_to")
    onwards = day.rowsBetween(0, Window.unboundedFollowing)
    return ends.select(
        "day",
        F.first("giver", ignorenulls=True).over(onwards).alias("take_from"),
        F.first("taker", ignorenulls=True).over(onwards).alias("bring_to"),
        (F.col("up_to") - F.coalesce(F.lag("up_to").over(day), F.lit(0))).alias("bikes"),
    )
