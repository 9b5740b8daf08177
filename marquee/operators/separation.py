"""How many links of shared films separate each actor from the most prolific one.

A breadth-first search over two tables that are stored once: which cast an
actor belongs to, and the actors first reached after 0, 1, 2 ... links.  Each
step reads only the last step's actors and their casts, and stores the actors
it newly reaches, so no step recomputes an earlier one and no pairs of actors
are made.  The search takes as many steps as the longest chain has links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.cast import top_actors
from marquee.sources.store import TableStore

_REACHED = "actor string, degrees int"


def cast_members(catalog: DataFrame, store: TableStore) -> DataFrame:
    """(cast_id, actor) of every distinct cast of two or more actors, stored."""
    casts = (catalog.select(F.array_sort(F.array_distinct("stars")).alias("actors"))
                    .where(F.size("actors") > 1).distinct())
    # Numbered as they are stored, so that a task that runs again can't number them anew.
    numbered = store.overwrite(casts.withColumn("cast_id", F.monotonically_increasing_id()), "casts")
    return numbered.select("cast_id", F.explode("actors").alias("actor"))


def actor_separation(catalog: DataFrame, store: TableStore) -> DataFrame:
    """One row per actor of the catalog: ``degrees`` is NULL where no chain of films leads to the start.

    ``catalog`` holds the ``stars`` of the clean catalog's rows.  The start is the
    first of ``top_actors``.  A cast of one links nobody.
    """
    members = cast_members(catalog, store)
    levels = store.new_folder("actor_levels")
    reached = top_actors(catalog, 1).select("actor")
    reached.write.parquet(f"{levels}/degrees=0")
    spark, degrees = store.spark, 0
    while not (frontier := spark.read.schema("actor string").parquet(f"{levels}/degrees={degrees}")).isEmpty():
        known = spark.read.schema(_REACHED).parquet(levels)
        casts = members.join(frontier, "actor", "left_semi").select("cast_id").distinct()
        near = members.join(casts, "cast_id", "left_semi").select("actor").distinct()
        degrees += 1
        near.join(known, "actor", "left_anti").write.parquet(f"{levels}/degrees={degrees}")
    actors = catalog.select(F.explode("stars").alias("actor")).distinct()
    known = spark.read.schema(_REACHED).parquet(levels)
    return actors.join(known, "actor", "left").select("actor", "degrees")
