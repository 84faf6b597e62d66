import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from quillstat.llm import jobs
from quillstat.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.brute_force import min_component_ids
from tests.llm.support import CONFLICTING_COLUMNS, sort_rows
from tests.support import LARGE_DATA_SETTINGS, get_sample_dir, settings


def create_vectors_df(spark, rows):
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    return vectors.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def expected_groups(rows, min_cosine=0.98):
    ids, vectors, labels = map(list, zip(*rows))
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & np.equal.outer(
        labels, labels
    )
    np.fill_diagonal(adjacency, False)
    group_ids = min_component_ids(ids, zip(*np.nonzero(adjacency)))
    return sort_rows(
        (i, n, g, i == g)
        for i, n, g in zip(ids, adjacency.sum(axis=1).tolist(), group_ids)
    )


def test_sample_groups_match_brute_force(spark):
    data_dir = get_sample_dir("sf0.01")
    rows = [
        tuple(r.values())
        for r in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    assert sort_rows(jobs.embedding_duplicates(spark, data_dir)) == expected_groups(
        rows
    )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "stripe_rows"),
    [(64, 0.98, 2048), (64, 0.98, 60), (20, 0.97, 100), (6, 0.98, 4)],
)
def test_clusters_near_threshold_match_brute_force(
    spark, dimensions, min_cosine, stripe_rows
):
    rng = np.random.default_rng(dimensions)
    cluster_ids = np.append(
        rng.integers(0, 100, 900), np.zeros(min(4 * stripe_rows, 400), int)
    )
    vectors = rng.normal(size=(100, dimensions))[cluster_ids]
    vectors += rng.normal(size=vectors.shape) * rng.uniform(
        0, 0.22, (len(cluster_ids), 1)
    )
    vectors *= rng.uniform(0.1, 10, (len(cluster_ids), 1))
    vectors[::50] = vectors[2::50][: len(vectors[::50])]
    rows = [(1000 - n, vector, n % 2) for n, vector in enumerate(vectors.tolist())]
    result = find_near_duplicate_vectors(
        create_vectors_df(spark, rows), min_cosine, stripe_rows
    )
    assert sort_rows(result) == expected_groups(rows, min_cosine)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 100)]
    singletons += [
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0, 0.0], 1),
    ]
    singletons += [(4, [1.0, 2.0], 2), (5, [-1.0, -2.0], 1)]
    duplicates = [(7, [1.0, 2.0], 1), (7, [1.0, 2.0], 1), (None, [1e300, 2e300], 1)]
    duplicates += [(6, [1e-300, 2.1e-300], 1)]
    with settings(spark, LARGE_DATA_SETTINGS):
        result = sort_rows(
            find_near_duplicate_vectors(
                create_vectors_df(spark, singletons + duplicates)
            )
        )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
    assert result == sort_rows(
        expected + [(vec_id, 3, 6, vec_id == 6) for vec_id, _, _ in duplicates]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_vectors_df(spark, [])).collect() == []
