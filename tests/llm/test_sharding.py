import zlib
from collections import Counter, defaultdict

import pytest

from quillstat.llm import jobs
from quillstat.llm.sharding import (
    Branch,
    Shard,
    assign_shards,
    build_balanced_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.support import sort_rows, create_documents_df, make_document_rows


def collect_placements(spark, *trees, n=40_000):
    return (
        spark.range(n).select(*(shard_for_key("id", tree) for tree in trees)).collect()
    )


def build_two_region_tree(first_rack_shards, capacity=None):
    west = Branch(
        "west",
        [Branch("a", first_rack_shards, capacity), Branch("b", [Shard(2), Shard(3)])],
    )
    return Branch(
        "root", [west, Branch("east", [Branch("a", [Shard(4), Shard(5, 3.0)])])]
    )


def test_assigns_every_document_to_a_shard_with_contiguous_slots(spark, corpus):
    data_dir, docs = corpus
    result = jobs.document_shards(spark, data_dir).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in docs]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key") for doc_id, text in encoded
    ]
    assert sort_rows(row[:4] for row in result) == sort_rows(expected)

    slots_by_shard = defaultdict(list)
    for row in result:
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in result}) == len(
        {row.doc_id for row in result}
    )


def test_shards_are_balanced_and_rows_move_only_to_new_shard(spark):
    placements = collect_placements(
        spark, build_balanced_tree(40), build_balanced_tree(41)
    )
    sizes = Counter(before for before, _ in placements)
    assert len(sizes) == 40 and all(870 < size < 1130 for size in sizes.values())
    moves = [(before, after) for before, after in placements if before != after]
    assert {after for _, after in moves} == {40}
    assert {before for before, _ in moves} == set(range(0, 40, 4))
    assert len(moves) == pytest.approx(40_000 / 44, rel=0.12)


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(
        row[0]
        for row in collect_placements(
            spark, build_two_region_tree([Shard(0, 2.0), Shard(1, 0)])
        )
    )
    assert sizes == pytest.approx(
        {0: 10_000, 2: 5000, 3: 5000, 4: 5000, 5: 15_000}, rel=0.05
    )


def test_rows_move_only_to_subtree_with_increased_weight(spark):
    trees = build_two_region_tree([Shard(0), Shard(1)]), build_two_region_tree(
        [Shard(0), Shard(1, 4.0)]
    )
    moves = {
        (before, after)
        for before, after in collect_placements(spark, *trees)
        if before != after
    }
    moves_from_east = {(before, after) for before in (4, 5) for after in range(4)}
    assert moves == {(0, 1), (2, 0), (2, 1), (3, 0), (3, 1)} | moves_from_east


def test_fixed_capacity_limits_rebalancing_to_the_rack(spark):
    trees = build_two_region_tree([Shard(0), Shard(1)], 2.0), build_two_region_tree(
        [Shard(0), Shard(1, 4.0)], 2.0
    )
    assert {
        tuple(row) for row in collect_placements(spark, *trees) if row[0] != row[1]
    } == {(0, 1)}


@pytest.mark.parametrize(
    "tree",
    [
        build_balanced_tree(0),
        Branch("root", [Shard(0), Branch("rack", [Shard(1)])]),
        Branch("root", [Shard(0), Shard(0)]),
    ],
)
def test_rejects_invalid_tree(tree):
    with pytest.raises(ValueError):
        shard_for_key("id", tree)


def test_shards_round_trip_through_parquet(spark, tmp_path):
    assigned_df = assign_shards(
        create_documents_df(spark, make_document_rows(*map(str, range(60)))),
        build_balanced_tree(3),
    )
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=8)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sort_rows(stored_df.select(assigned_df.columns)) == sort_rows(assigned_df)
    assert stored_df.filter("size = 'extra' AND draw = 'extra'").count() == 60
