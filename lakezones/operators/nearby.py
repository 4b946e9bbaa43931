"""Joins by likeness instead of equality: strings within a few edits, points nearest to others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakezones.functions.geo import EARTH_RADIUS_KM, haversine_km
from lakezones.session import stored

FIRST_CELL = 0.25  # degrees


def _without_one(text: Column) -> Column:
    """The text without each of its characters in turn."""
    places = F.sequence(F.lit(1), F.length(text))
    shorter = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.when(F.length(text) > 0, shorter).otherwise(F.array().cast("array<string>"))


def deletions(text: Column, most: int) -> Column:
    """All distinct strings that a text becomes by removing up to ``most`` characters."""

    def longer(found: Column, _: int) -> Column:
        return F.array_union(found, F.flatten(F.transform(found, _without_one)))

    return reduce(longer, range(most), F.array(text))


def similar_strings(left: DataFrame, right: DataFrame, group: str, text: str, most: int = 2) -> DataFrame:
    """(group, text, match, edits): the texts of both sides that are at most ``most`` edits apart.

    An edit inserts, removes or replaces one character.  Two texts that close
    become equal by removing up to ``most`` characters from each, so they are
    joined on what such removals leave, and only what meets is compared.  A text
    of n characters has about n**most / most! of those, which suits names, not
    long texts.  Rows whose group or text is null match nothing.
    """

    def shortened(df: DataFrame, name: str) -> DataFrame:
        known = df.where(F.col(group).isNotNull() & F.col(text).isNotNull()).select(group, text).distinct()
        return known.select(group, F.col(text).alias(name), F.explode(deletions(F.col(text), most)).alias("_left"))

    return (
        shortened(left, text)
        .join(shortened(right, "match"), [group, "_left"])
        .select(group, text, "match")
        .distinct()
        .withColumn("edits", F.levenshtein(text, "match"))
        .where(F.col("edits") <= most)
    )


def nearest_points(places: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """(place, rank, point, distance_km): the ``k`` nearest ``points`` of every row of ``places``.

    Both have an id (``place``, ``point``), ``lat`` and ``lng``.  Points are found
    through a grid: a place looks at its own cell and the eight around it.  If the
    k-th point it finds there is nearer than anything outside can be, it is done;
    the others look again with cells twice as wide, so crowded areas never search
    far and empty ones always find their points.  Equal distances go by the
    smaller point.  With fewer than ``k`` points, every place lists them all.
    The grid doesn't wrap around at the date line.
    """
    total = points.count()
    open_, done, width = places.select("place", "lat", "lng"), [], FIRST_CELL
    while total:
        x, y = F.floor(F.col("lat") / width), F.floor(F.col("lng") / width)
        around = F.explode(F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
        cells = points.select("point", F.col("lat").alias("plat"), F.col("lng").alias("plng"), x.alias("x"), y.alias("y"))
        distance = haversine_km(F.col("lat"), F.col("lng"), F.col("plat"), F.col("plng"))
        order = Window.partitionBy("place").orderBy("distance_km", "point")
        # What lies beyond the nine cells is at least a cell's width away along a
        # meridian, or across one, which is nearer the closer the place is to a pole.
        turn = F.radians(F.lit(min(width, 90.0)))
        safe = EARTH_RADIUS_KM * F.asin(F.cos(F.radians("lat")) * F.sin(turn))
        found = stored(
            open_.withColumn("cell", around)
            .select("place", "lat", "lng", "cell.*")
            .join(cells, ["x", "y"])
            .select("place", "point", distance.alias("distance_km"), safe.alias("safe"))
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k),
            "nearest",
        )
        whole = width > 360
        sure = found.where((F.col("rank") == min(k, total)) & (F.lit(whole) | (F.col("distance_km") < F.col("safe"))))
        done.append(found.join(sure.select("place"), "place", "left_semi").select("place", "rank", "point", "distance_km"))
        open_ = open_.join(sure.select("place"), "place", "left_anti")
        if whole or open_.isEmpty():
            break
        width *= 2
    if not done:
        kinds = places.schema["place"].dataType.simpleString(), points.schema["point"].dataType.simpleString()
        return places.sparkSession.createDataFrame([], "place {}, rank int, point {}, distance_km double".format(*kinds))
    return reduce(DataFrame.unionByName, done)
