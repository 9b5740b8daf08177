"""Consistent-hash ring with virtual nodes and bounded loads, in DataFrame functions only.

Documents and the shards' virtual nodes lie on one ring.  A document belongs to
the next virtual node clockwise; where that node's shard is full, it goes on
clockwise to the next shard with room.  Only counts per arc of the ring (one arc
per virtual node) are brought together to settle who overflows where; documents
then find their shard by their rank within their arc.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.shared import stored

CELLS = 1 << 16


def ring(spark: SparkSession, shards: int, virtual_nodes: int, cells: int = CELLS) -> DataFrame:
    """(cell, arc, shard) of the ring's cells that hold a virtual node; arcs count clockwise from 0.

    Two nodes of one cell leave one, of the lower shard.
    """
    shard, node = (F.col("id") % shards).cast("int"), F.floor(F.col("id") / shards)
    nodes = spark.range(shards * virtual_nodes).select(shard.alias("shard"), F.pmod(F.xxhash64(shard, node), F.lit(cells)).alias("cell"))
    held = nodes.groupBy("cell").agg(F.min("shard").alias("shard"))
    return held.select("cell", (F.row_number().over(Window.orderBy("cell")) - 1).alias("arc"), "shard")


def _settle(arcs: Column, total: Column, shards: int, slack: float) -> Column:
    """From the arcs' (arc, shard, n) in clockwise order: (arc, start, until, shard, slot) of each run of ranks.

    Arcs fill their shards in clockwise order.  With no slack, shards take equal
    counts, the first ones one more if the number isn't divisible.
    """
    run = "struct<arc:int,start:bigint,until:bigint,shard:int,slot:bigint>"
    no_runs = F.array().cast(f"array<{run}>")

    def room(s: Column) -> Column:
        return F.ceil(total * (1 + slack) / shards) if slack else F.floor(total / shards) + (s < total % shards).cast("long")

    def place(state: Column, arc: Column) -> Column:
        """Pour an arc's documents into the shards ahead of it, nearest first."""
        ahead = F.array_distinct(
            F.transform(F.concat(F.slice(arcs, arc["arc"] + 1, F.size(arcs)), F.slice(arcs, F.lit(1), arc["arc"])), lambda x: x["shard"])
        )

        def pour(s: Column, shard: Column) -> Column:
            used = F.element_at(s["filled"], shard + 1)
            until = F.least(arc["n"], s["done"] + room(shard) - used)
            new = F.struct(arc["arc"].alias("arc"), s["done"].alias("start"), until.alias("until"), shard.alias("shard"), used.alias("slot"))
            more = F.struct(
                until.alias("done"),
                F.transform(s["filled"], lambda v, i: F.when(i == shard, v + until - s["done"]).otherwise(v)).alias("filled"),
                F.concat(s["runs"], F.array(new.cast(run))).alias("runs"),
            )
            return F.when(until > s["done"], more).otherwise(s)

        start = F.struct(F.lit(0).cast("long").alias("done"), state["filled"].alias("filled"), state["runs"].alias("runs"))
        return F.aggregate(ahead, start, pour)

    first = F.struct(F.lit(0).cast("long").alias("done"), F.array_repeat(F.lit(0).cast("long"), shards).alias("filled"), no_runs.alias("runs"))
    return F.aggregate(arcs, first, place)["runs"]


def assign_shards(docs: DataFrame, shards: int = 16, virtual_nodes: int = 16, slack: float = 0.0, cells: int = CELLS) -> DataFrame:
    """Put every row into a shard; returns ``doc_id``, ``shard`` and ``slot`` with the other columns of ``docs``.

    ``slack`` is how far a shard's count may exceed the mean: more slack moves
    fewer documents when shards or documents are added, and none makes counts at
    most one apart.  ``slot`` numbers a shard's rows from 0 without gaps.

    Rows with a null ``doc_id`` share one place on the ring and are dealt like any
    others; repeated rows count each.  An empty table gives no rows.  Columns of
    ``docs`` named like the new ones (``shard``, ``slot``) are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ("doc_id", "shard", "slot")]
    place = F.xxhash64("doc_id")
    rows = docs.select("doc_id", F.struct(*kept).alias("rest") if kept else F.lit(None).alias("rest"), place.alias("place"))
    rows = rows.withColumn("cell", F.pmod("place", F.lit(cells)))
    counts = docs.select(F.pmod(place, F.lit(cells)).alias("cell")).groupBy("cell").agg(F.count("*").alias("n"))

    nodes = stored(ring(spark, shards, virtual_nodes, cells))
    # Every cell belongs to the next node clockwise; those after the last one to arc 0.
    steps = spark.range(cells).select(F.col("id").alias("cell")).join(nodes, "cell", "left")
    clockwise = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, 0)
    arcs = steps.select("cell", F.coalesce(F.last("arc", True).over(clockwise), F.lit(0)).alias("arc")).join(counts, "cell", "left")
    before = Window.partitionBy("arc").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    arcs = arcs.select("cell", "arc", F.coalesce("n", F.lit(0)).alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    arcs = stored(arcs)

    loads = arcs.groupBy("arc").agg(F.sum("n").alias("n")).join(nodes.select("arc", "shard"), "arc")
    listed = loads.agg(F.sort_array(F.collect_list(F.struct("arc", "shard", "n"))).alias("arcs"), F.sum("n").alias("total"))
    runs = listed.select(F.inline(_settle(F.col("arcs"), F.col("total"), shards, slack))).withColumnRenamed("slot", "first_slot")

    within = Window.partitionBy("cell").orderBy("place", "doc_id")
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1)
    cell_runs = arcs.filter("n > 0").join(runs, "arc").filter("start < before + n and until > before").select("cell", "before", "start", "until", "shard", "first_slot")
    # At most one row per cell and one more per run: a size that the corpus doesn't change.
    cell_runs = F.broadcast(stored(cell_runs))
    at = F.col("before") + F.col("rank")
    found = ranked.join(cell_runs, "cell").filter((at >= F.col("start")) & (at < F.col("until")))
    return found.select("doc_id", *[F.col("rest")[c].alias(c) for c in kept], "shard", (F.col("first_slot") + at - F.col("start")).alias("slot"))
