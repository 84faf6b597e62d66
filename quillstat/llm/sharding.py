"""Sharding by a weighted hash tree of regions, racks and shards (after Weil et al., 2006).

Each row is routed from the root to a shard by weighted rendezvous hashing. At each level, every
child gets an exponentially distributed score from a hash of the row's key and the child's name,
divided by its weight, and the child with the lowest score is selected. Scores are independent of
siblings, so changing weights only moves rows into subtrees that gained weight or out of subtrees
that lost weight.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    floor,
    from_json,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from quillstat.llm.columns import (
    with_hash_block,
    nest_input_columns,
    unnest_input_columns,
)
from quillstat.operators.ordering import with_running_totals


@dataclass(frozen=True)
class Shard:
    """A leaf node of the tree."""

    name: int
    weight: float = 1.0


@dataclass(frozen=True)
class Branch:
    """An internal node of the tree: a rack, a region or the root.

    With a fixed ``capacity``, changes inside the branch never move rows into or out of it.
    Otherwise its weight is the sum of its children's, so shards fill in proportion to their weights.
    """

    name: str
    children: Sequence["Branch | Shard"]
    capacity: float | None = None

    @property
    def weight(self) -> float:
        """The branch's weight relative to its siblings, or 0 if no descendant can accept rows."""
        children_weight = sum(child.weight for child in self.children)
        return (
            children_weight
            if self.capacity is None or not children_weight
            else self.capacity
        )


def build_balanced_tree(
    n_shards: int, regions: int = 2, racks_per_region: int = 2
) -> Branch:
    """Distribute shards 0 to ``n_shards - 1`` round-robin across racks of equal, fixed capacity.

    Adding a shard only moves rows to it from the other shards in its rack.
    """
    n_racks = regions * racks_per_region
    racks = [
        Branch(
            f"rack-{rack}",
            [Shard(name) for name in range(rack, n_shards, n_racks)],
            1.0,
        )
        for rack in range(n_racks)
    ]
    return Branch(
        "root", [Branch(f"region-{i}", racks[i::regions]) for i in range(regions)]
    )


def shard_for_key(key: Column | str, tree: Branch, seed: int = 0) -> Column:
    """Return the shard that a key maps to. Null keys are hashed like any other key."""
    if tree.weight <= 0:
        raise ValueError("the tree has no shard with a positive weight")
    key_hash, level, node_index = xxhash64(lit(seed), key), [tree], lit(0)
    while all(isinstance(node, Branch) for node in level):
        sibling_groups = [
            [child for child in node.children if child.weight > 0] for node in level
        ]
        node_index = _select_child(
            key_hash, _build_children_lookup(sibling_groups)[node_index]
        )
        level = [child for siblings in sibling_groups for child in siblings]
        key_hash = xxhash64(key_hash)
    if not all(isinstance(node, Shard) for node in level):
        raise ValueError("all shards must lie at the same depth")
    return lit([shard.name for shard in level])[node_index]


def _build_children_lookup(sibling_groups: list[list[Branch | Shard]]) -> Column:
    """Build a lookup from each node in a level to its children and their next-level indices."""
    if any(
        len({child.name for child in siblings}) < len(siblings)
        for siblings in sibling_groups
    ):
        raise ValueError("the children of a branch must have different names")
    indices = count()
    lookup = [
        [
            {"name": str(c.name), "weight": c.weight, "place": next(indices)}
            for c in siblings
        ]
        for siblings in sibling_groups
    ]
    schema = "array<array<struct<name: string, weight: double, place: int>>>"
    return from_json(lit(json.dumps(lookup)), schema)


def _select_child(key_hash: Column, children: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, child["name"]), 11) + 1
        ) / 2.0**53
        return struct(-ln(uniform) / child["weight"], child["place"].alias("at"))

    return array_min(transform(children, score_child))["at"]


def assign_shards(
    df: DataFrame,
    tree: Branch,
    key: str = "doc_id",
    ties: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its 0-based index in the shard in seeded random order.

    Rows with equal or null keys share a shard, with the ``ties`` columns as tiebreakers for their
    slots. Rows that are still tied get consecutive slots. No task has to sort an entire shard.
    """
    sort_hash = xxhash64(lit("slot"), lit(seed), key, *ties).alias("draw")
    sharded_df = with_hash_block(
        nest_input_columns(df, shard_for_key(key, tree, seed).alias("shard"), sort_hash)
    )
    ranked_df = with_running_totals(sharded_df, ["shard"], ["draw"], rank=lit(1))
    return unnest_input_columns(
        ranked_df.withColumn("slot", col("rank") - 1), "shard", "slot"
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write sharded rows as Parquet, partitioned by ``shard`` with each file sorted by ``slot``."""
    repartitioned_df = sharded_df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    )
    writer = repartitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
