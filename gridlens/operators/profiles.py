"""Groups of meters whose load has a similar shape over the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.hashing import key_hash
from gridlens.session import work_dir

HOURS = 24
#: Squared distance below which two profiles differ by rounding only.
SAME = 1e-18


def load_profiles(current: DataFrame) -> DataFrame:
    """Each meter's mean active power per hour of day, divided by the mean of the 24 (meter_id, profile).

    Only the shape is left: a meter with twice the load of another has the
    same profile.  Meters without a power value in some hour, or with means
    that average 0, have none.
    """
    hourly = (
        current.filter("global_active_power IS NOT NULL")
        .groupBy("meter_id", F.hour("ts").alias("hour"))
        .agg(F.avg("global_active_power").alias("power"))
    )
    in_order = F.array_sort(F.collect_list(F.struct("hour", "power")))
    means = hourly.groupBy("meter_id").agg(F.transform(in_order, lambda h: h["power"]).alias("means"))
    level = F.aggregate("means", F.lit(0.0), lambda total, x: total + x) / HOURS
    shaped = means.filter(F.size("means") == HOURS).withColumn("level", level).filter("level <> 0")
    return shaped.select("meter_id", F.transform("means", lambda x: x / F.col("level")).alias("profile"))


def _distances(centres: list[list[float]]) -> Column:
    """Squared distances from a profile to each centre."""

    def distance(centre: list[float]) -> Column:
        squares = F.zip_with("profile", F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)

    return F.array(*map(distance, centres))


def _nearest(centres: list[list[float]]) -> Column:
    distances = _distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _first_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Up to k different profiles, each drawn with a chance that grows with its squared distance from those before."""
    draw = -F.log((key_hash(seed, "meter_id") + 1) / F.lit(2.0**32 + 1))
    first = points.orderBy(draw, "meter_id").first()
    centres = [first["profile"]] if first else []
    while centres and len(centres) < k:
        apart = points.withColumn("apart", F.array_min(_distances(centres))).filter(F.col("apart") > SAME)
        further = apart.orderBy(draw / F.col("apart"), "meter_id").first()
        if not further:
            break
        centres.append(further["profile"])
    return centres


def group_profiles(profiles: DataFrame, k: int = 4, tolerance: float = 0.001, seed: int = 42) -> DataFrame:
    """Put meters into k groups of similar profiles: meter_id, profile, group (from 0), distance.

    Meters go to the nearest centre and centres to the mean of their meters,
    until at most ``tolerance`` of the meters lie nearer to another group's
    mean than to their own.  Every step is one pass that returns k rows.  A
    group that loses all its meters starts again from the profile furthest
    from any centre, so none stays empty.  Fewer than k different profiles
    give one group each.  ``distance`` is to the mean of the meter's group.
    """
    spark, path = profiles.sparkSession, work_dir(profiles.sparkSession, "profiles")
    profiles.write.parquet(path)
    points = spark.read.parquet(path)
    centres, before = _first_centres(points, k, seed), None
    if not centres:
        return points.withColumns({"group": F.lit(0), "distance": F.lit(0.0)})
    while True:
        moved = F.lit(True) if before is None else F.col("group") != _nearest(before)
        means = (
            points.withColumn("group", _nearest(centres))
            .groupBy("group")
            .agg(F.count("*").alias("n"), F.count_if(moved).alias("moved"), F.array(*[F.avg(F.get("profile", F.lit(h))) for h in range(HOURS)]).alias("mean"))
            .collect()
        )
        if before and sum(r["moved"] for r in means) <= tolerance * sum(r["n"] for r in means):
            break  # the centres are the means of the groups around those before
        held = {r["group"]: r["mean"] for r in means}
        before = centres if len(held) == len(centres) else None
        for lost in set(range(len(centres))) - held.keys():
            known = list(held.values())
            held[lost] = points.orderBy(F.array_min(_distances(known)).desc(), "meter_id").first()["profile"]
        centres = [held[g] for g in range(len(centres))]
    placed = points.withColumn("group", _nearest(before))
    return placed.withColumn("distance", F.sqrt(F.get(_distances(centres), F.col("group"))))
