"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node picks as its leader the first of itself and its neighbours in a new
pseudo-random order, and the graph is contracted to those leaders. An iteration is one aggregation
and two lookup joins, so nodes may have any degree. The graph shrinks by a constant factor each time
regardless of shape: a million-node chain takes about as many iterations as a tree. Once the edge
count is small enough, a single task labels the rest, which avoids a long tail of tiny iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from quillstat.operators.joins import lookup_join
from quillstat.sources.scratch import stage

MAX_EDGES_IN_TASK = 100_000


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    joined = lookup_join(df, leaders.toDF(column, "followed"), column, "left")
    return joined.withColumn(column, coalesce("followed", column)).drop("followed")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        struct(xxhash64(lit(seed), column), col(column).alias("end")) for column in "ab"
    )
    candidates = edges.select(
        least(*endpoints).alias("first"), explode(array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("first")["end"].alias("component"))


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    def label_components(table: pa.Table) -> pa.Table:
        encoded = pa.concat_arrays(
            [*table["a"].chunks, *table["b"].chunks]
        ).dictionary_encode()
        endpoints = encoded.indices.to_numpy().reshape(2, -1)
        parent = np.arange(len(encoded.dictionary))
        while np.ptp(parent[endpoints], axis=0).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        return pa.table(
            {"node": encoded.dictionary, "component": encoded.dictionary.take(parent)}
        )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.groupBy().applyInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )


def connected_components(
    edges: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Return ``node, component`` for every node in a two-column edge list without self-loops.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges = edges.toDF("a", "b").distinct()
    leader_mappings = []
    while not leader_mappings or edges.count() > max_edges_in_task:
        leaders = stage(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges, "a", leaders), "b", leaders
        ).filter("a != b")
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = stage(contracted.select(*endpoints).distinct())

    components = stage(_label_in_single_task(edges))
    for leaders in reversed(leader_mappings):
        components = _replace_with_leaders(leaders, "component", components)
    return components
