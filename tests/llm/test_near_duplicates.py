import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.llm.minhash import MinHash
from starmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from starmart.llm.queries import near_duplicate_documents
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_component_min_ids,
    generate_words,
    generate_text,
    split_words,
)


def brute_force_dedup(rows):
    shingle_sets = []
    for _, text in rows:
        words = split_words(text)
        shingle_sets.append(
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) > 0
        and not a.isdisjoint(b)
        and 100 * len(a & b) >= 75 * len(a | b)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return [
        (ids[n], len(shingle_sets[n]), min_id, ids[n] == min_id)
        for n, min_id in enumerate(get_component_min_ids(ids, edges))
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1)
    return " ".join(words)


@pytest.mark.usefixtures("no_broadcasts")
def test_groups_spanning_multiple_blocks_match_brute_force(spark):
    rng = random.Random(1)
    cluster_base, chain, at_threshold, below_threshold, shared_prefix, long_doc = (
        generate_words(rng, n) for n in (120, 400, 44, 45, 40, 60_000)
    )
    texts = [
        *(apply_random_edits(rng, cluster_base, rng.randint(1, 5)) for _ in range(150)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *(
            " ".join(words)
            for words in (
                at_threshold,
                at_threshold[:34],
                below_threshold,
                below_threshold[:34],
            )
        ),
        *(" ".join(shared_prefix) + " " + generate_text(rng, 12) for _ in range(60)),
        *["The same\tFEW words", "the  same few words\n"] * 40,
        *(apply_random_edits(rng, long_doc, 50) for _ in range(2)),
        "again " * 50,
        "again " * 5,
        "again " * 4,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS, (None, "the same few words")]
    expected = brute_force_dedup(rows)
    assert 100 < sum(is_kept for *_, is_kept in expected) < len(rows) - 150
    assert_rows(
        near_duplicate_groups(documents(spark, rows), block_size=3).drop("key"),
        expected,
    )


def test_near_duplicate_job_matches_brute_force(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    rows = list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
    assert_rows(near_duplicate_documents(spark, medium_dir), brute_force_dedup(rows))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (2, "a b c"),
            (1, "A b c"),
            (1, "A b c"),
            (2, "other"),
            (None, "a b c"),
            (3, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.filter("key = 'untouched'").select("doc_id", "text"),
        [(1, "A b c"), (2, "other"), (3, None)],
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows(near_duplicate_groups(documents(spark, [])), [])


@pytest.mark.parametrize("kept_bits", [1, 2, 4])
@pytest.mark.parametrize(("shift", "similarity"), [(0, 1), (20, 0.5), (60, 0)])
def test_similarity_estimates_correct_for_hash_collisions(kept_bits, shift, similarity):
    rng = random.Random(2)
    minhash = MinHash(kept_bits=kept_bits)
    word_lists = [generate_words(rng, 130) for _ in range(200)]
    left, right = (
        minhash.signatures(
            minhash.minima(
                minhash.shingle_sets(
                    pa.array(" ".join(w[offset : offset + 64]) for w in word_lists)
                )
            )
        )
        for offset in (0, shift)
    )
    assert left.nbytes == 200 * 256 * kept_bits // 8
    assert np.diag(minhash.estimates(left, right)).mean() == pytest.approx(
        similarity, abs=0.015
    )
