import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from starmart.llm.alignment import align
from starmart.llm.decontamination import (
    DEFAULT_RULES,
    drop_contaminated,
    find_contamination,
)
from starmart.llm.queries import benchmark_contamination
from tests.comparison import assert_rows, collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_words,
    generate_text,
)


def reference_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_alignment_matches_smith_waterman_reference():
    rng = np.random.default_rng(12)
    for _ in range(300):
        item = rng.integers(4, size=rng.integers(1, 12))
        passage = rng.integers(4, size=rng.integers(0, 30))
        if alignment := align(item, passage):
            aligned_span = passage[alignment.start : alignment.end]
            assert (
                alignment.score
                == reference_score(item, passage)
                == reference_score(item, aligned_span)
            )
        else:
            assert reference_score(item, passage) == 0


@pytest.mark.usefixtures("no_broadcasts")
def test_detects_edited_copies_and_ignores_short_overlaps(spark):
    rng = random.Random(13)
    item, frequent_item, long_item = (
        generate_words(rng, size) for size in (24, 10, 100)
    )
    stopwords = "of the and to in a"
    leaks = {
        1: (item, 48),
        2: ([f"{word.upper()}," for word in item], 48),
        3: (["changed" if i % 6 == 3 else word for i, word in enumerate(item)], 36),
        4: ([*item[:8], "two", "more", *item[8:15], *item[16:]], 43),
    }
    rows = [
        (doc_id, f"{generate_text(rng, 30)} {' '.join(words)} {generate_text(rng, 30)}")
        for doc_id, (words, _) in leaks.items()
    ]
    rows += [
        (5, f"{generate_text(rng, 150_000)} {' '.join(long_item[40:55])}"),
        rows[0],
        (None, " ".join(item)),
    ]
    rows += [
        (doc_id, f"{doc_id} {' '.join(frequent_item)}") for doc_id in range(100, 300)
    ]
    clean_texts = [
        " ".join(item[:6]),
        " ".join(reversed(item)),
        *(f"{stopwords} {generate_text(rng, 9)}" for _ in range(200)),
    ]
    rows += [*enumerate(clean_texts, 1000), *EDGE_CASE_DOCUMENTS]
    items = [
        (8, " ".join(item)),
        (7, " ".join(item)),
        (None, " ".join(frequent_item)),
        (9, " ".join(long_item)),
    ]
    items += [
        (10, None),
        (11, ""),
        (12, "two texts"),
        (13, f"{stopwords} {generate_text(rng, 14)}"),
    ]

    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    expected = [
        (doc_id, score / 48, 7, score, 30, 30 + len(words))
        for doc_id, (words, score) in leaks.items()
    ]
    expected += [
        (5, 0.15, 9, 30, 150_000, 150_015),
        expected[0],
        (None, 1.0, 7, 48, 0, 24),
    ]
    expected += [(doc_id, 1.0, None, 20, 1, 11) for doc_id in range(100, 300)]
    assert_rows(result_df.selectExpr("doc_id", "inline(matches)"), expected)
    assert_rows(
        result_df.groupBy("contaminated").count(),
        [(True, len(expected)), (False, len(rows) - len(expected))],
    )


def test_job_matches_brute_force_alignment(spark, small_dir):
    def read_word_hashes(table_name):
        ids, texts = (
            column.to_pylist()
            for column in pq.read_table(f"{small_dir}/{table_name}.parquet").columns[:2]
        )
        tokenized_texts = (
            re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower()) for text in texts
        )
        return {
            row_id: np.array([hash(word) for word in words])
            for row_id, words in zip(ids, tokenized_texts, strict=True)
        }

    items = read_word_hashes("benchmark").values()
    expected = [
        (
            doc_id,
            sum(
                bool(align(item, word_hashes, DEFAULT_RULES.least_score(len(item))))
                for item in items
            ),
        )
        for doc_id, word_hashes in read_word_hashes("documents").items()
    ]
    assert any(count for _, count in expected)
    assert_rows(
        benchmark_contamination(spark, small_dir).select("doc_id", "n_items"), expected
    )


def test_drop_contaminated_preserves_clean_documents(spark):
    docs_df = documents(
        spark, [(1, "Q: what is six times seven?"), (1, "what is six"), (2, None)]
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(1, "What is six times seven")])
    )
    assert collect_multiset(clean_df) == collect_multiset(
        docs_df.filter("text IS NULL OR text NOT LIKE 'Q%'")
    )


def test_empty_tables(spark):
    rows = [(1, "one two three four")]
    result_df = find_contamination(documents(spark, rows), benchmark(spark, []))
    assert_rows(result_df.select("doc_id", "contaminated"), [(1, False)])
    assert_rows(find_contamination(documents(spark, []), benchmark(spark, rows)), [])
