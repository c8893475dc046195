"""Distributed union-find: connected components of a graph given as a table of links.

Alternates two steps until nothing changes. The large star hangs every larger
neighbour of a node below the smallest node next to it; the small star does
the same for the smaller neighbours. Both keep the components and shrink their
depth fast, so a handful of rounds is enough even for long chains. Minima are
aggregated before the shuffle. A node with more than a 500th of all links has
them dealt over many tasks, each with a copy of its minimum; there can be only
500 such nodes, so their names are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.tables import discard, stored


#: A node with more than one in so many links is busy, and has its links dealt over as many parts.
_PARTS = 500
#: Links that never make a node busy.
_FEW_LINKS = 1_000


def _with_least(links: DataFrame, total: int) -> tuple[DataFrame, DataFrame]:
    """``links(a, b)`` with the smallest b of their a as column least, and the table (a, least) itself.

    ``total`` is the number of links, from which follows which nodes are busy.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
    is_busy = F.col("n") > max(total // _PARTS, _FEW_LINKS)
    busy = F.broadcast(least.where(is_busy).select("a", F.lit(_PARTS).alias("parts")))
    part = F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("b"), F.lit(_PARTS)).cast("int")).alias("part")
    copies = F.explode(F.sequence(F.lit(0), F.when(is_busy, _PARTS - 1).otherwise(0))).alias("part")
    dealt = links.join(busy, "a", "left").select("a", "b", part)
    return dealt.join(least.select("a", "least", copies), ["a", "part"]), least.select("a", "least")


def _large_star(links: DataFrame, total: int) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    found, _ = _with_least(both, 2 * total)
    return found.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(links: DataFrame, total: int) -> DataFrame:
    found, least = _with_least(links, total)
    lower = found.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return lower.unionByName(least.withColumnRenamed("least", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns (node, root) for every node in ``links(a, b)``; root is the smallest node it reaches.

    Both columns are bigint and not NULL. Repeated links, links in either
    direction and links of a node to itself are allowed; the latter alone make
    no row. No links give an empty result.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = stored(links, "links")
    before, total = None, links.count()
    while True:
        last, links = links, stored(_small_star(_large_star(links, total), total), "components")
        discard(last)
        state = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before, total = state, state[0]
