"""Find homes that a register holds under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions import geo
from refinery.operators.components import connected_components
from refinery.sources.files import stored

EDITS = 2
REACH_M = 150


def bare(text: Column) -> Column:
    """ASCII letters and digits only, in lower case."""
    return F.lower(F.regexp_replace(text, "[^A-Za-z0-9]", ""))


def linked_homes(register: DataFrame, edits: int = EDITS, reach_m: int = REACH_M) -> DataFrame:
    """Per record: ``home_id``, the smallest id of its home, and ``n_ids``, how many ids that home has.

    Two records match if their house numbers are equal, their streets at most
    ``edits`` single-character edits apart and their positions at most
    ``reach_m`` metres apart, going by letters and digits alone. Records joined by matches, directly or through others, are
    one home. A record without a number, street or finite position matches none.

    Entries that agree in all of this are merged first, so a home entered a
    thousand times is compared once. The rest meet only where they share a
    house number and a cube of the map.
    """
    place = ["number", "street", "lat", "long"]
    records = register.select("id", bare(F.col("house_number")).alias("number"), bare(F.col("street")).alias("street"), "lat", "long")
    usable = records.where((F.col("number") != "") & (F.col("street") != "") & geo.is_position(F.col("lat"), F.col("long")))
    entries = stored(usable.groupBy(*place).agg(F.min("id").alias("entry")), "register-entries")
    size, point = 2.0 * reach_m, geo.sphere_point(F.col("lat"), F.col("long"))
    own = entries.select("*", *[c.alias(a) for c, a in zip(geo.cell_of(point, size), "xyz")])
    near = entries.select("number", *[F.col(c).alias(f"other_{c}") for c in ("street", "lat", "long", "entry")],
                          F.explode(geo.cells_within(point, size, reach_m)).alias("c")).select("number", "other_street", "other_lat", "other_long", "other_entry", "c.*")
    pairs = own.join(near, ["number", "x", "y", "z"]).where((F.col("entry") < F.col("other_entry"))
        & (F.levenshtein("street", "other_street", edits) >= 0)
        & (geo.distance_m(F.col("lat"), F.col("long"), F.col("other_lat"), F.col("other_long")) <= reach_m))
    roots = connected_components(pairs.select(F.col("entry").alias("u"), F.col("other_entry").alias("v")))
    homes = entries.join(roots.withColumnRenamed("node", "entry"), "entry", "left").select(*place, F.coalesce("root", "entry").alias("home"))
    named = stored(records.join(homes, place, "left").select("id", F.coalesce("home", "id").alias("home_id")), "linked-records")
    return named.join(named.groupBy("home_id").agg(F.count("*").alias("n_ids")), "home_id").select("id", "home_id", "n_ids")
