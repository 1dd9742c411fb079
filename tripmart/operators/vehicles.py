"""Where vehicles are left without a next trip, and where trips start without a vehicle waiting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What happens in a zone, in the order in which it counts at one moment.
ARRIVES, DEPARTS, GIVES_UP = 0, 1, 2
ZONE = ("taxi_type", "location_id")


def _summary(events: Column, carried: Column) -> Column:
    """What a stretch of time does to a zone, whatever number ``x`` of vehicles waits at its start.

    min(max(x + shift, least), most) vehicles wait at its end, and unserved + max(0, short - x) trips start without one.
    ``carried`` vehicles arrived before and could still wait, if no trip took them.
    """
    names = ("shift", "least", "most", "present", "short", "unserved")
    state = lambda *values: F.struct(*(v.cast("long").alias(n) for n, v in zip(names, values, strict=True)))

    def step(s: Column, event: Column) -> Column:
        shift, least, most, present, short, unserved = (s[n] for n in names)
        # Those that came first take trips first, so never more wait than have arrived and not reached their time.
        left = present - 1
        return (F.when(event["what"] == ARRIVES, state(shift + 1, least + 1, most + 1, present + 1, short, unserved))
                .when(event["what"] == GIVES_UP, state(shift, F.least(least, left), F.least(most, left), left, short, unserved))
                .when(most == 0, state(shift, least, most, present, short, unserved + 1))
                .when(least == 0, state(shift - 1, least, most - 1, present, short + 1, unserved))
                .otherwise(state(shift - 1, least - 1, most - 1, present, short, unserved)))

    none = F.lit(0)
    return F.aggregate(events, state(none, none, carried, carried, none, none), step)


def empty_vehicle_moves(silver: DataFrame, max_wait: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Arrivals and departures of every zone and service, and how many departures waiting vehicles could take at most.

    After a dropoff a vehicle waits in the zone for up to ``max_wait``, both ends included, for one trip of its service.
    ``left_empty`` vehicles find none; ``came_empty`` trips need a vehicle from elsewhere. Rows that share
    service and trip key are one trip. Serving trips by the longest-waiting vehicle reaches the maximum, since all wait equally long.

    Each hour of a zone is summed up by itself (each day, for waits above an hour), for any number of vehicles
    waiting at its start; the few summaries are then chained. So a busy zone is spread over many tasks.
    """
    if not dt.timedelta(0) <= max_wait <= dt.timedelta(days=1):
        raise ValueError(f"vehicles wait between no time and a day, not {max_wait}")
    hourly = max_wait <= dt.timedelta(hours=1)
    stretch = lambda at: F.struct(F.to_date(at).alias("day"), (F.hour(at) if hourly else F.lit(0)).alias("hour"))
    fields = ("pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id")
    trips = silver.groupBy("taxi_type", "trip_id").agg(F.min(F.struct(*fields)).alias("trip")).select("taxi_type", "trip.*")

    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    over = end + F.lit(max_wait)

    def event(zone: str, at: Column, what: int, carried: Column) -> Column:
        return F.struct(F.col(zone).alias("location_id"), stretch(at).alias("stretch"), at.alias("at"), F.lit(what).alias("what"),
                        carried.alias("carried"))

    events = trips.select("taxi_type", F.inline(F.array(
        event("dropoff_location_id", end, ARRIVES, F.lit(False)), event("pickup_location_id", start, DEPARTS, F.lit(False)),
        event("dropoff_location_id", over, GIVES_UP, stretch(end) != stretch(over))))).where("location_id is not null")
    stretches = events.groupBy(*ZONE, "stretch").agg(
        F.sort_array(F.collect_list(F.struct("at", "what"))).alias("events"), F.count_if("carried").alias("carried"),
        F.count_if(F.col("what") == ARRIVES).alias("arrivals"), F.count_if(F.col("what") == DEPARTS).alias("departures"))
    summed = stretches.select(*ZONE, "stretch", "arrivals", "departures", _summary(F.col("events"), F.col("carried")).alias("s"))

    def follow(done: Column, part: Column) -> Column:
        s, waiting = part["s"], done["waiting"]
        return F.struct(F.least(F.greatest(waiting + s["shift"], s["least"]), s["most"]).alias("waiting"),
                        (done["unserved"] + s["unserved"] + F.greatest(F.lit(0), s["short"] - waiting)).alias("unserved"))

    nothing = F.struct(F.lit(0).cast("long").alias("waiting"), F.lit(0).cast("long").alias("unserved"))
    zones = summed.groupBy(*ZONE).agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"),
                                      F.sort_array(F.collect_list(F.struct("stretch", "s"))).alias("parts"))
    came_empty = F.aggregate("parts", nothing, follow, lambda done: done["unserved"])
    return (zones.select(*ZONE, "arrivals", "departures", came_empty.alias("came_empty"))
            .withColumn("reused", F.col("departures") - F.col("came_empty"))
            .select(*ZONE, "arrivals", "departures", "reused", (F.col("arrivals") - F.col("reused")).alias("left_empty"), "came_empty"))
