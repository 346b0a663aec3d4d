"""Hierarchical weighted hash tree: place rows on shards by region, rack and shard.

Every level is a race: each child draws an exponential waiting time from a hash
of (key, child), divided by the child's weight, and the shortest wait wins. A
child therefore wins in proportion to its weight, and changing one weight moves
rows only into or out of that child's subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.llm.tables import kept, read_table

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]

#: Sub-groups of a shard that number their rows independently; fixes the size of the offset table.
SLOT_GROUPS = 1024


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """Equal weights, shards numbered from 0 through all racks."""
    return {f"region{r}": {f"rack{r}.{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)}
                           for k in range(racks)} for r in range(regions)}


def add_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    No existing subtree changes its weight, so every row that moves goes to the new shard.
    """
    new = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {f"region+{new}": {f"rack+{new}": {new: weight}}}


def _race(key: Column, entrants: list[tuple[int, str, float, int]], parent: Column) -> Column:
    """The number of the entrant with the shortest weighted wait, among those (parent, name, weight, number) below `parent`."""
    table = F.array(*[F.struct(F.lit(p).alias("parent"), F.lit(n).alias("name"), F.lit(float(w)).alias("weight"),
                               F.lit(i).alias("number")) for p, n, w, i in entrants if w > 0])

    def wait(e: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, e["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / e["weight"]).alias("wait"), e["number"].alias("number"))

    # The parent is bound to a variable; written into the filter itself, it would be drawn again for every entrant.
    return F.transform(F.array(parent), lambda won: F.array_min(
        F.transform(F.filter(table, lambda e: e["parent"] == won), wait))["number"])[0]


def place(rows: DataFrame, key: str, tree: Tree, into: str) -> DataFrame:
    """Adds column `into`, the shard of `key`: the winning region, its winning rack, that rack's winning shard.

    A NULL key is a key like any other. Children of weight 0 get no rows.
    """
    regions, racks, shards = [], [], []
    for r, (region, inner) in enumerate(tree.items()):
        regions.append((0, region, sum(sum(s.values()) for s in inner.values()), r))
        for rack, members in inner.items():
            shards += [(len(racks), f"shard{s}", weight, s) for s, weight in members.items()]
            racks.append((r, rack, sum(members.values()), len(racks)))
    region, rack = f"__{into}_region", f"__{into}_rack"
    return (rows.withColumn(region, _race(F.col(key), regions, F.lit(0)))
            .withColumn(rack, _race(F.col(key), racks, F.col(region)))
            .withColumn(into, _race(F.col(key), shards, F.col(rack))).drop(region, rack))


def number_rows(placed: DataFrame, shard: str, order: list[str]) -> DataFrame:
    """Adds `slot`: the rows of each shard numbered from 0 without gaps.

    A shard's rows are spread over SLOT_GROUPS groups by hash and numbered
    within the group; a table of at most shards x SLOT_GROUPS offsets, small
    enough to broadcast at any input size, joins the groups together.
    """
    grouped = placed.withColumn("slot_group", F.pmod(F.xxhash64(*order), F.lit(SLOT_GROUPS)))
    offsets = grouped.groupBy(shard, "slot_group").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy(shard).orderBy("slot_group")) - F.col("count")).drop("count")
    within = Window.partitionBy(shard, "slot_group").orderBy(*order)
    return (grouped.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), [shard, "slot_group"])
            .withColumn("slot", F.col("before") + F.col("place")).drop("slot_group", "place", "before"))


def shard_documents(docs: DataFrame, tree: Tree) -> DataFrame:
    """Places documents on the shards of a tree.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law,
    shard, slot and grown_shard, the shard after one more is added. A NULL text
    counts as empty; repeated ids share a shard and get slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    measured = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = place(place(measured, "doc_id", tree, "shard"), "doc_id", add_shard(tree), "grown_shard")
    # Stored once: numbering reads the placement twice, and this spares a second pass over the texts.
    return number_rows(kept(docs.sparkSession, placed, "shard-placement"), "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every row of `documents` on 40 shards: four regions of two racks of five."""
    return shard_documents(read_table(spark, root, "documents"), even_tree(4, 2, 5))
