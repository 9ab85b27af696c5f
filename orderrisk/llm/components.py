"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.session import ensure_checkpoint_dir

# A node that holds more than this share of all links is a hub; there are fewer hubs than its inverse.
HUB_SHARE = 1 / 1000


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b: numbers) to the smallest node it is connected with: (node, component).

    Each step points nodes at the smallest neighbour known so far, so chains shorten by half. The links of a hub stay
    spread over all tasks. Nulls link nothing, repeated links and links to oneself change nothing, no links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (state := _state(pairs)) != before:
        before = state
        raised = _large_star(pairs, state[0]).distinct().checkpoint()
        pairs = _small_star(raised, state[0]).distinct().checkpoint()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())


def _state(pairs: DataFrame) -> tuple:
    """A row count and an order-free hash: equal for equal link tables."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first())


def _large_star(pairs: DataFrame, n_pairs: int) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, or to itself if it is the smallest."""
    both = pairs.union(pairs.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("links"))
    return _with_least(both, least, 2 * n_pairs).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _with_least(rows: DataFrame, least: DataFrame, n_rows: int) -> DataFrame:
    """Add each node's ``least`` to its rows (a, b). That of hubs is broadcast, so their rows need not meet in one task."""
    limit = int(n_rows * HUB_SHARE)
    hubs = F.broadcast(least.where(F.col("links") > limit).select("a", "least"))
    others = least.where(F.col("links") <= limit).select("a", "least")
    return rows.join(hubs, "a").union(rows.join(hubs, "a", "left_anti").join(others, "a"))


def _small_star(pairs: DataFrame, n_pairs: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("links"))
    moved = _with_least(pairs, least, n_pairs).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least"))
