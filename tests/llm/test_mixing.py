from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from quillstat.llm import jobs
from quillstat.llm.mixing import cycled_weights, named_weights, plan_mix
from tests.llm.support import (
    sort_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan, settings


def exact_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = dict(zip(names, cycle([3, 1, 2])))
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        over_cap = [
            name for name in uncapped_weights if allocations[name] > 2 * sizes[name]
        ]
        if not over_cap:
            return targets | allocations
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            del uncapped_weights[name]


def test_each_source_is_within_half_a_document_of_exact_target(spark, corpus):
    data_dir, docs = corpus
    result = jobs.source_mix(spark, data_dir).collect()
    expected = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in docs
    ]
    assert sort_rows((r.doc_id, r.size, r.source) for r in result) == sort_rows(
        expected
    )

    rows_by_source = defaultdict(list)
    for row in result:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in exact_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            r.source_size == sizes[source] and r.taken <= 2 * r.size for r in rows
        )
        assert all(r.target == pytest.approx(float(target)) for r in rows)
        assert abs(sum(r.taken for r in rows) - target) <= max(r.size for r in rows) / 2


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    rows = [
        (1, generate_text(1, 10), "a"),
        (2, generate_text(2, 130), "b"),
        (3, generate_text(3, 460), "c"),
    ]
    weights = named_weights({"a": 2, "b": 2, "c": 1})
    mix = plan_mix(create_documents_df(spark, [*rows, (4, "", "unnamed")]), weights)
    targets = dict(mix.sources.select("source", "target").collect())
    assert targets == {"a": 20, "b": 260, "c": 320, "unnamed": 0}


def test_infeasible_budget_upsamples_weighted_sources_to_their_caps(spark):
    rows = [(1, "x y", "a"), (2, "x y z", None)]
    mix = plan_mix(
        create_documents_df(spark, rows),
        named_weights({"a": 1}),
        budget=10,
        max_epochs=3,
    )
    assert sort_rows(mix.decisions().select("doc_id", "copies")) == [(1, 3), (2, 0)]


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_documents_df(
        spark,
        [(i, generate_text(i, 20), "hot" if i % 3 else "cold") for i in range(300)],
    )

    def collect_decisions(df, seed):
        return sort_rows(plan_mix(df, cycled_weights(1), 1.2, seed=seed).decisions())

    baseline = collect_decisions(docs_df, 0)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_decisions(docs_df.repartition(7), 0) == baseline
    assert collect_decisions(docs_df, 1) != baseline


def test_documents_are_replicated_as_planned_without_python_udfs(spark):
    docs_df = create_documents_df(spark, edge_case_rows())
    mix = jobs.standard_mix(docs_df)
    mixed_df = mix.documents()
    expected_copies = Counter()
    for row in mix.decisions().collect():
        expected_copies[row.doc_id, row.source] += row.copies
    assert mixed_df.dtypes == docs_df.dtypes
    assert (
        Counter(map(tuple, mixed_df.select("doc_id", "source").collect()))
        == +expected_copies
    )
    assert "Python" not in get_physical_plan(mixed_df)
