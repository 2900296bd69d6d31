"""Connected components of a link table, by star contraction in DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` holds node pairs in its first two columns; nulls and links of a
    node with itself count for nothing.  Returns (node, component) with one row
    for each node of a link but the component's smallest one.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node next to it, until only stars are left; this takes a
    logarithmic number of rounds in practice.  Rounds are stored tables, so a
    lost executor repeats one step, and the join on a node with very many links
    can be split.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links, before = materialize(links.distinct(), "links"), None
    while before != (now := _state(links)):
        before = now
        lows = links.select(F.col("high").alias("node"), "low").union(links.select(F.col("low").alias("node"), "low"))
        lows = materialize(lows.groupBy("node").agg(F.min("low").alias("least")), "links")
        hung = links.join(lows, links.low == lows.node).select("high", F.col("least").alias("low"))
        links = materialize(hung.distinct(), "links")
        lows = materialize(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), "links")
        smaller = links.join(lows, links.high == lows.node).where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = materialize(smaller.union(lows).distinct(), "links")
    return links.toDF("node", "component")


def _state(links: DataFrame) -> tuple:
    """Count and checksum that tell whether a round changed anything."""
    digest = F.xxhash64("high", "low")
    return tuple(links.agg(F.count("*"), F.sum(digest.bitwiseAND(0xFFFFFFFF)), F.bit_xor(digest)).first())
