"""Connected components of large graphs, by repeated contraction."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveworks.llm.storage import stored

SHARES = 64


def local_roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Smallest member of each node's component, for links between nodes 0 to n - 1."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def join_groups(members: DataFrame, facts: DataFrame, group: str) -> DataFrame:
    """``members`` with the columns of ``facts``, which has one row per ``group``.

    A group may hold most of the members, so each is dealt over up to ``SHARES``
    tasks by a hash of its members' columns, and its facts go to the shares in use.
    """
    dealt = members.withColumn("_share", F.pmod(F.xxhash64(*members.columns), F.lit(SHARES)))
    shares = dealt.select(group, "_share").distinct().join(facts, group)
    return dealt.join(shares, [group, "_share"]).drop("_share")


def components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (``a``, ``b``): ``node`` and ``component``, one of its nodes.

    In each round every node moves to its smallest neighbour, or stays if it is
    smaller, and links move with their ends.  Nodes named by a hash, in random
    order, need a number of rounds that grows with the logarithm of the longest
    path.  Minima are combined before the shuffle, so a node with very many
    links is no burden.
    """
    moves: list[DataFrame] = []
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        move = stored(ends.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("to")), "moves")
        moves.append(move)
        at = {c: move.select(F.col("node").alias(f"{c}_node"), F.col("to").alias(f"to_{c}")) for c in "ab"}
        moved = (links.join(at["a"], F.col("a") == F.col("a_node")).join(at["b"], F.col("b") == F.col("b_node"))
                 .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")))
        links = stored(moved.where("a <> b").distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(later: DataFrame, move: DataFrame) -> DataFrame:
        later = later.select(F.col("node").alias("via"), "component")
        return move.join(later, F.col("to") == F.col("via"), "left").select("node", F.coalesce("component", "to").alias("component"))

    last = moves[-1].select("node", F.col("to").alias("component"))
    return stored(reduce(follow, reversed(moves[:-1]), last), "components")
