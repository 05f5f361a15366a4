import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from starmart.llm.embedding_dedup import embedding_groups
from starmart.llm.quantizer import Quantizer
from starmart.llm.queries import near_duplicate_embeddings
from tests.comparison import assert_rows
from tests.llm.corpora import get_component_min_ids, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def brute_force_dedup(rows):
    vectors_by_label_and_dim = defaultdict(dict)
    for i, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            vectors_by_label_and_dim[label, len(vector)][i] = np.array(
                vector
            ) / math.hypot(*vector)
    edges = []
    for group in vectors_by_label_and_dim.values():
        row_indices = np.array(list(group))
        unit_vectors = np.array(list(group.values()))
        edges += row_indices[
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1))
        ].tolist()
    ids = [row[0] for row in rows]
    degrees = Counter(i for edge in edges for i in edge)
    return [
        (ids[i], degrees[i], min_id, ids[i] == min_id)
        for i, min_id in enumerate(get_component_min_ids(ids, edges))
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_finds_each_similar_pair_once_across_inverted_lists_and_tiles(spark):
    rng = np.random.default_rng(14)
    base_vectors = rng.normal(size=(500, 20))
    dense_cluster = base_vectors[0] + rng.normal(scale=0.12, size=(400, 20))
    vectors = [
        *base_vectors,
        *(3 * base_vectors + rng.normal(scale=0.6, size=(500, 20))),
        *dense_cluster,
        *[dense_cluster[0]] * 50,
    ]
    rows = [
        (i, vector.tolist(), int(i % 7 == 0))
        for i, vector in enumerate(rng.permutation(vectors))
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    edge_case_vectors += [[1.0, 0.0], [1e300, 1e298], [1.0] * 999]
    rows += [(2000 + i, vector, 0) for i, vector in enumerate(edge_case_vectors * 2)]
    rows += [
        rows[1],
        (None, rows[2][1], rows[2][2]),
        (3000, [1.0], None),
        (3001, [1.0], None),
        (None, [2.0], 5),
    ]
    expected = brute_force_dedup(rows)
    assert 200 < sum(degree == 1 for _, degree, *_ in expected) < 900
    assert_rows(
        embedding_groups(embeddings(spark, rows), sample_rows=600, tile_side=40),
        expected,
    )


def test_rows_differing_only_by_null_are_not_duplicates_at_min_sample_size(spark):
    vectors = [
        [1.0, 2.0],
        [1.0, None, 2.0],
        [None, 1.0, 2.0],
        [0.0, 1.0],
        [-0.0, 1.0],
        [1.0],
        [1.0, None],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)] + [
        (7, [1.0, 2.0], None),
        (8, [1.0, 2.0], None),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (0, 1, 2, 5, 6, 7, 8)] + [
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert_rows(embedding_groups(embeddings(spark, rows), sample_rows=1), expected)


def test_job_has_full_recall(spark, large_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{large_dir}/embeddings.parquet").to_pylist()
    ]
    assert_rows(near_duplicate_embeddings(spark, large_dir), brute_force_dedup(rows))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 1)], [(1, [1.0], 1)]], ids=["empty", "null", "single"]
)
def test_handles_input_too_small_to_index(spark, rows):
    assert_rows(
        embedding_groups(embeddings(spark, rows)), [(1, 0, 1, True)] * len(rows)
    )


def test_index_prunes_most_inverted_lists_and_candidates():
    vectors = np.random.default_rng(15).normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    quantizer = Quantizer.fit(vectors, lists=64, subspaces=8, radius=0.2)
    list_ids, codes, errors = quantizer.encode(vectors)
    assert quantizer.probes(vectors, list_ids, 0.2).mean() < 0.2
    approx_distances = quantizer.distances(vectors, 0, codes[list_ids == 0])
    exact_distances = np.linalg.norm(vectors[:, None] - vectors[list_ids == 0], axis=2)
    assert (
        np.abs(approx_distances - exact_distances) <= errors[list_ids == 0] + 1e-9
    ).all()
    assert (approx_distances <= 0.2 + errors[list_ids == 0]).mean() < 0.01
