"""Connected components as iterated DataFrame joins.

Edges that lie in one partition are first replaced by a star around the
smallest node of what they connect.  Then each round hooks every node to its smallest neighbour, follows those hooks to
their roots by doubling, and goes on with the edges between different roots.
A round leaves at most half of the nodes that still have edges, so the number
of rounds grows with the logarithm of the graph, whatever its shape.  Every
step's table is checkpointed, so the lineage stays short.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sinks.storage import ensure_checkpoint_dir

# A task holds at most about so many edges in memory.
EDGES_HELD = 4_000_000


def _stars(edges: pd.DataFrame) -> pd.DataFrame:
    """(a, b) for each node a and the smallest node b that ``edges`` connect it with."""
    codes, names = pd.factorize(pd.concat([edges["a"], edges["b"]], ignore_index=True), sort=True)
    a, b = codes[:len(edges)], codes[len(edges):]
    root = np.arange(len(names))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    leaves = np.flatnonzero(root != np.arange(len(names)))
    return pd.DataFrame({"a": names[leaves], "b": names[root[leaves]]})


def _fewer_edges(edges: DataFrame) -> DataFrame:
    """Edges that connect the same nodes, without the cycles and paths inside a partition."""

    def contract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for frame in frames:
            held.append(frame)
            rows += len(frame)
            if rows >= EDGES_HELD:
                yield _stars(pd.concat(held))
                held, rows = [], 0
        if rows:
            yield _stars(pd.concat(held))

    return edges.mapInPandas(contract, edges.schema)


def components_of_edges(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that an edge (a, b) joins to another.

    The component is its smallest node.  Edges may repeat, point either way or
    join a node to itself; those with a NULL end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    open_edges = _fewer_edges(edges.select("a", "b").where("a != b").distinct()).checkpoint()
    labels = None
    while True:
        both = open_edges.union(open_edges.select("b", "a"))
        # A node with edges to several smaller ones, or to both a smaller and a larger one, is no leaf or centre of a star.
        smaller, larger = F.count_if(F.col("b") < F.col("a")), F.count_if(F.col("b") > F.col("a"))
        hooked = (both.groupBy("a").agg(F.min("b").alias("b"), ((smaller > 1) | ((smaller > 0) & (larger > 0))).alias("tangled"))
                  .select(F.col("a").alias("node"), F.least("a", "b").alias("root"), "tangled").checkpoint())
        tangled = hooked.agg(F.max("tangled")).first()[0]
        roots = hooked.select("node", "root")
        moved = tangled
        while moved:
            # Each step doubles the way to the root; the last tells whether any is left.
            for _ in range(2):
                further = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
                jumped = roots.join(further, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved"))
                roots = jumped.select("node", "root")
            jumped = jumped.checkpoint()
            roots = jumped.select("node", "root")
            moved = bool(jumped.where("moved").limit(1).count())
        if labels is None:
            labels = roots.select("node", F.col("root").alias("component"))
        elif tangled is not None:
            merged = roots.select(F.col("node").alias("component"), "root")
            labels = (labels.join(merged, "component", "left")
                      .select("node", F.coalesce("root", "component").alias("component")).checkpoint())
        if not tangled:
            return labels
        ends = open_edges
        for end in ("a", "b"):
            ends = ends.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end)
        ends = ends.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).where("a != b").distinct()
        open_edges = _fewer_edges(ends).checkpoint()


def connected_components(memberships: DataFrame) -> DataFrame:
    """Component of every node from (node, attribute) memberships.

    Nodes that share an attribute value belong together.  Instead of all pairs
    within a value's group, each member is joined to the group's smallest node.
    Nodes without any attribute should appear with a NULL attr.  Returns (node,
    component) where component is the smallest node of the component.
    """
    pairs = memberships.select("node", "attr").distinct()
    smallest = pairs.where("attr is not null").groupBy("attr").agg(F.min("node").alias("b"))
    joined = components_of_edges(pairs.join(smallest, "attr").select(F.col("node").alias("a"), "b"))
    return (pairs.select("node").distinct().join(joined, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


# Functions of this module run inside Python workers; ship them by value so that
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
