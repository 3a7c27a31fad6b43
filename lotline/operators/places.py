"""Car parks as places: which others are near, and which fill up alike."""

from __future__ import annotations

from functools import reduce
from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOURS = [f"h{h}" for h in range(24)]
SETTLED = 0.99  # a group is right if no other one's centre is nearer than this share of the distance to its own


def nearest_free(carparks: DataFrame, latest: DataFrame, lot_type: str = "C", k: int = 3) -> DataFrame:
    """The ``k`` nearest other car parks with free lots, for each car park with coordinates.

    ``latest`` holds the latest counts per region, car park and lot type.
    Places are matched within a grid: all that is nearer than a cell's width
    lies in the cells around. Only places with too few found so near are tried again on a
    grid twice as wide, so that distant pairs are never formed where near ones suffice.
    """
    x, y = F.col("carpark_longitude"), F.col("carpark_latitude")
    places = carparks.where("carpark_id is not null").where((x != 0) & (y != 0)).select("carpark_id", x.alias("x"), y.alias("y")).checkpoint()
    counts = latest.where(F.col("lot_type") == lot_type).groupBy(F.trim("carpark_id").alias("id")).agg(
        F.sum("lots_available").alias("lots_available"), F.min("as_of").alias("as_of")).where("lots_available > 0")
    free = places.join(counts, F.trim("carpark_id") == F.col("id")).select(
        F.col("carpark_id").alias("nearby_id"), F.col("x").alias("fx"), F.col("y").alias("fy"), "lots_available", "as_of").checkpoint()
    of = places.agg(F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))).first()[0] or 0.0
    width = max(1.0, of * sqrt(k / max(k, free.count())))

    def cell(px: str, py: str, *by):
        return [F.floor(F.col(c) / width) + d for c, d in zip((px, py), by or (0, 0))]

    order = Window.partitionBy("carpark_id").orderBy("distance_m", "nearby_id")
    around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    left, out = places, []
    while True:
        cx, cy = cell("x", "y")
        asked = left.select("*", F.explode(around).alias("dx")).select("*", F.explode(around).alias("dy")).select(
            "carpark_id", "x", "y", (cx + F.col("dx")).alias("cx"), (cy + F.col("dy")).alias("cy"))
        fx, fy = cell("fx", "fy")
        near = (asked.join(free.select("*", fx.alias("cx"), fy.alias("cy")), ["cx", "cy"]).where("nearby_id <> carpark_id")
                .withColumn("distance_m", F.sqrt((F.col("x") - F.col("fx")) ** 2 + (F.col("y") - F.col("fy")) ** 2))
                .withColumn("place_rank", F.row_number().over(order)).where(F.col("place_rank") <= k))
        last = width >= of
        if not last:
            enough = F.count_if(F.col("distance_m") <= width).over(Window.partitionBy("carpark_id")) == k
            near = near.withColumn("enough", enough).where("enough")
        found = near.select("carpark_id", "place_rank", "nearby_id", "distance_m", "lots_available", "as_of").checkpoint()
        out.append(found)
        if last:
            return reduce(DataFrame.unionByName, out)
        left = left.join(found.select("carpark_id").distinct(), "carpark_id", "left_anti").checkpoint()
        if left.isEmpty():
            return reduce(DataFrame.unionByName, out)
        width *= 2


def usage_groups(occupancy: DataFrame, k: int = 4) -> DataFrame:
    """``carpark_id, mean_rate, usage_group``: car parks grouped by their occupancy through the day.

    A car park's profile is its mean rate for each hour of the day; one that
    lacks an hour belongs to no group. Groups are improved pass by pass (k-means),
    starting from profiles far apart, until no car park is clearly nearer to another group.
    """
    rates = occupancy.where("carpark_id is not null").groupBy("carpark_id").agg(*[
        F.avg(F.when(F.hour("hour_start") == h, F.col("occupancy_rate"))).alias(c) for h, c in enumerate(HOURS)])
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in HOURS])
    rates = rates.checkpoint()
    profiles = rates.where(whole)

    def distance(centre):
        return F.sqrt(sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(HOURS, centre)), F.lit(0.0)))

    def nearest(centres):
        return F.array_min(F.array(*[F.struct(distance(c).alias("d"), F.lit(g).alias("g")) for g, c in enumerate(centres)]))

    def farthest(centres):
        """The profile farthest from its nearest centre, if any differs from all of them."""
        found = profiles.select(*HOURS, nearest(centres)["d"].alias("d")).where("d > 0").orderBy(F.desc("d"), *HOURS).limit(1).collect()
        return [tuple(r)[:24] for r in found]

    centres = [tuple(r) for r in profiles.select(*HOURS).orderBy(*HOURS).limit(1).collect()]
    while centres and len(centres) < k and (more := farthest(centres)):
        centres += more
    previous = None
    while centres:
        own = nearest(centres)
        stray = F.lit(False)
        if previous:  # the groups as they were dealt, against their centres as they are now
            dealt = F.get(F.array(*[distance(c) for c in centres]), nearest(previous)["g"])
            stray = own["d"] < SETTLED * dealt
        means = (profiles.select(*HOURS, own["g"].alias("g"), stray.alias("stray")).groupBy("g")
                 .agg(*[F.avg(c).alias(c) for c in HOURS], F.count_if("stray").alias("strays")).collect())
        if previous and not sum(r.strays for r in means):
            break
        now = {r.g: tuple(r[c] for c in HOURS) for r in means}
        if len(now) < len(centres):  # a group that lost all its members starts anew
            kept = list(now.values())
            centres, previous = kept + farthest(kept), None
        else:
            previous, centres = centres, [now[g] for g in range(len(centres))]
    mean = sum((F.col(c) for c in HOURS), F.lit(0.0)) / 24
    group = F.when(whole, nearest(previous)["g"]) if centres else F.lit(None)
    return rates.select("carpark_id", mean.alias("mean_rate"), group.cast("int").alias("usage_group"))
