"""Multi-source reachability in a directed graph, computed in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.plans.joins import lookup_join
from spanloom.plans.scratch import materialize


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each distinct ``start``, with the shortest distance in ``hops``.

    ``edges`` run from ``tail`` to ``head``, and a start node reaches itself in 0 hops. Each iteration extends all
    pairs less than one stride apart by walks of exactly that length, then doubles the stride. Distances are
    contiguous, so the search stops when an iteration finds no new pairs.
    """
    reached = materialize(
        start_nodes.select(
            "start", F.col("start").alias("node"), F.lit(0).alias("hops")
        )
    )
    walks = materialize(edges.select("tail", "head").distinct())
    stride = 1
    while True:
        extended = lookup_join(
            walks,
            reached.withColumnRenamed("node", "tail"),
            ["tail"],
            "inner",
            ["head"],
        )
        candidates = extended.groupBy("start", F.col("head").alias("node")).agg(
            (F.min("hops") + stride).alias("hops")
        )
        newly_reached = materialize(
            candidates.join(reached, ["start", "node"], "left_anti")
        )
        if newly_reached.isEmpty():
            return reached
        doubled = lookup_join(
            walks, walks.toDF("first", "tail"), ["tail"], "inner", ["head"]
        )
        walks = materialize(
            doubled.select(F.col("first").alias("tail"), "head").distinct()
        )
        reached = reached.unionByName(newly_reached)
        stride = 2 * stride
