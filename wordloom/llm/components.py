"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every
    node of the links (``a``, ``b``) that isn't its own root.

    Alternates two steps until the links stand still: every node links its
    larger neighbours to its smallest one, then its smaller neighbours and
    itself. The graph becomes one star per component in a number of rounds
    that grows with the logarithm of its size. Each round is written to the
    shared checkpoint folder, so no row passes through the driver and a lost
    executor costs one round.
    """
    links = materialize(_ordered(links), "links")
    state = None
    while (found := _fingerprint(links)) != state:
        state = found
        links = materialize(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _ordered(links: DataFrame) -> DataFrame:
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return _ordered(both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _ordered(moved.union(smallest))
