"""What meters do together: groups of similar load, and outages at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradegrid.functions import columns as C
from tradegrid.plans.storage import checkpoint_root
from tradegrid.sources.energy import energy_records, names_meter, with_clock

LOAD_GROUPS = 4
#: Centres that move less than this between two passes are settled.
SETTLED = 1e-7


def clocked_readings(lines: DataFrame) -> DataFrame:
    """Readings with a meter and a real time: line_id, meter, zone, hour, consumption and production.

    ``hour`` counts clock hours from 1970-01-01 00; every day has 24.
    """
    real = with_clock(energy_records(lines.where(names_meter()))).where(F.col("_seconds") < 60)
    hour = F.unix_date(F.make_date("_year", "_month", "_day")) * 24 + F.col("_hour")
    return real.select("line_id", "meter", F.coalesce("zone", F.lit("")).alias("zone"), hour.alias("hour"), "consumption", "production")


def load_profiles(readings: DataFrame) -> DataFrame:
    """``meter, profile``: the mean consumption of each hour of the day, relative to the mean of these 24 numbers.

    Meters without readings for some hour, or without a positive mean, have none.
    """
    hours = [F.avg(F.when(F.col("hour") % 24 == h, F.col("consumption"))) for h in range(24)]
    means = readings.groupBy("meter").agg(F.array(*hours).alias("means"))
    mean = F.aggregate("means", F.lit(0.0), lambda total, x: total + x) / 24
    # A missing hour makes the mean NULL. Rounding makes profiles equal that differ by the order of their sums.
    return means.withColumn("mean", mean).where("mean > 0").select("meter", F.transform("means", lambda x: F.round(x / F.col("mean"), 9)).alias("profile"))


def _distance(profile: str, centre: list[float]) -> Column:
    squares = F.zip_with(profile, F.array(*map(F.lit, centre)), lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def meter_load_groups(readings: DataFrame, groups: int = LOAD_GROUPS) -> DataFrame:
    """Meters grouped by the shape of their average day: meter, load_group and distance to the group's centre.

    There are ``groups`` groups, or one for each distinct profile if those are
    fewer. Groups begin with profiles far from each other. Every pass gives each
    meter to its nearest centre and moves the centres to the mean of their
    meters, until they rest. A group that loses all meters starts again from the
    profile farthest from its centre. Only centres come to the driver.
    """
    checkpoint_root(readings.sparkSession)
    profiles = load_profiles(readings).checkpoint()
    first = profiles.agg(F.min_by("profile", "meter")).first()[0]
    if first is None:
        return profiles.select("meter", F.lit(1).alias("load_group"), F.lit(0.0).alias("distance"))
    centres = [first]
    while len(centres) < groups:
        nearest = F.array_min(F.array(*(_distance("profile", c) for c in centres)))
        far = profiles.select("profile", F.struct(nearest, "meter").alias("away")).agg(F.max("away"), F.max_by("profile", "away")).first()
        if far[0][0] == 0:
            break
        centres.append(far[1])

    settled = False
    while not settled:
        away = F.array(*(F.struct(_distance("profile", c).alias("distance"), F.lit(i).alias("group")) for i, c in enumerate(centres)))
        placed = profiles.select("meter", "profile", F.array_min(away).alias("near"))
        means = F.array(*(F.avg(F.col("profile")[h]) for h in range(24)))
        farthest = F.max_by("profile", F.struct("near.distance", "meter"))
        found = placed.groupBy("near.group").agg(means.alias("mean"), F.max("near.distance").alias("reach"), farthest.alias("farthest")).collect()
        moved = {r["group"]: list(r["mean"]) for r in found}
        spare = [r["farthest"] for r in sorted(found, key=lambda r: -r["reach"])]
        last, centres = centres, [moved.get(i) or spare.pop(0) for i in range(len(centres))]
        settled = len(moved) == len(centres) and max(abs(x - y) for a, b in zip(last, centres) for x, y in zip(a, b)) < SETTLED
    own = F.array(*(_distance("profile", c) for c in centres))[F.col("near.group")]
    return placed.select("meter", (F.col("near.group") + 1).alias("load_group"), own.alias("distance"))


def simultaneous_meter_outages(readings: DataFrame) -> DataFrame:
    """Per grid zone, when most of its meters were without readings at once.

    A meter is out in the hours without a reading between its first and last
    one. It belongs to the zone of its latest line. Zones in which no meter is
    ever out are left out. Every outage is a start and an end; those are added up
    by zone and hour first, so the running total over a zone sees one row for
    each hour at most.
    """
    hours = readings.groupBy("meter", "hour").agg(F.max(F.struct("line_id", "zone")).alias("last"))
    by_meter = Window.partitionBy("meter")
    hours = hours.select(
        F.max("last").over(by_meter)["zone"].alias("zone"), "hour", F.lag("hour").over(by_meter.orderBy("hour")).alias("before")
    )

    def change(at: Column, out: int, meters: int) -> Column:
        return F.struct(at.cast("int").alias("at"), F.lit(out).alias("out"), F.lit(meters).alias("meters"))

    changes = F.when(F.col("before").isNull(), F.array(change(F.lit(None), 0, 1))).when(
        F.col("hour") - F.col("before") > 1, F.array(change(F.col("before") + 1, 1, 0), change(F.col("hour"), -1, 0))
    )
    summed = hours.select("zone", F.explode(changes).alias("x")).groupBy("zone", "x.at").agg(F.sum("x.out").alias("out"), F.sum("x.meters").alias("meters"))
    by_zone = Window.partitionBy("zone")
    running = summed.select(
        "zone", "at", F.sum("out").over(by_zone.orderBy("at")).alias("out"), F.lead("at").over(by_zone.orderBy("at")).alias("until"), F.sum("meters").over(by_zone).alias("meters")
    )
    most = running.withColumn("most", F.max("out").over(by_zone)).where((F.col("out") == F.col("most")) & (F.col("most") > 0))
    found = most.groupBy("zone", "meters", F.col("most").alias("most_out")).agg(F.min("at").alias("first"), F.sum(F.col("until") - F.col("at")).alias("hours"))
    return found.select("zone", "meters", "most_out", C.hour_number_label(F.col("first")).alias("first_hour"), "hours")
