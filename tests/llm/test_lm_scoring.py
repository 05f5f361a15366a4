import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import ppm
from starmart.llm.lm_scoring import score_texts, train_text_model
from starmart.llm.queries import document_scores
from starmart.llm.queries_sql import UNIGRAM_SCORES_SQL
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words


def extract_ngrams(text, order):
    symbols = ("edge", *(text or "").encode(), "edge")
    padded = (0,) * order + symbols
    return [(padded[i : i + order], symbols[i]) for i in range(1, len(symbols))]


def build_reference_scorer(train_texts, order):
    """Build a symbol-by-symbol reference scorer for PPM with exclusion sets and for the unigram baseline."""
    trie = defaultdict(Counter)
    for text in train_texts:
        for context, symbol in extract_ngrams(text, order):
            for backoff in range(order + 1):
                trie[context[backoff:]][symbol] += 1
    word_counts = Counter(
        word for text in train_texts for word in [*split_words(text), "end"]
    )
    smoothed_total = word_counts.total() + 0.1 * (len(word_counts) + 1)

    @cache
    def compute_probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                candidate: count
                for candidate, count in trie[context[backoff:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= set(counts)
        return escape_prob / (257 - len(excluded))

    def score_text(text):
        counts = [word_counts[word] for word in [*split_words(text), "end"]]
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            sum(
                math.log10(compute_probability(*ngram))
                for ngram in extract_ngrams(text, order)
            ),
        )

    return score_text


def assert_scores(scored_df, rows, reference_scorer):
    def sort_rows(results):
        return sorted(results, key=lambda row: (str(row[0]), row[1]))

    actual = sort_rows(scored_df.drop("bits_per_byte").collect())
    for actual_row, expected_row in zip(
        actual,
        sort_rows((doc_id, *reference_scorer(text)) for doc_id, text in rows),
        strict=True,
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=1e-9)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("order", [2, 3, 5])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(8)
    train_rows = [
        *((doc_id, generate_text(rng, 30, "aAbcé")) for doc_id in range(40)),
        *EDGE_CASE_DOCUMENTS[:7],
    ]
    rows = [
        *train_rows,
        *((doc_id, generate_text(rng, 20, "abcdzü")) for doc_id in range(40, 60)),
        *EDGE_CASE_DOCUMENTS[7:],
    ]
    rows.append((60, generate_text(rng, 30_000, "abc")))
    scored_df = score_texts(
        documents(spark, rows),
        train_text_model(documents(spark, train_rows), order),
        batch_bytes=2000,
    )
    assert_scores(
        scored_df, rows, build_reference_scorer([text for _, text in train_rows], order)
    )


@pytest.mark.parametrize("context", [b"abr", b"zra", b"zza", b"zzz"])
def test_probabilities_sum_to_one_for_any_context(context):
    paths, counts = np.unique(
        ppm.paths_of(3, pa.array(["abracadabra", "a bra"])).values, return_counts=True
    )
    prefix = sum(
        byte << ppm.SYMBOL_BITS * lag for lag, byte in enumerate(reversed(context), 1)
    )
    probabilities = 10 ** ppm.log10_probabilities(
        ppm.extend_levels([], paths, counts, 3), prefix + np.arange(ppm.SYMBOLS)
    )
    assert probabilities.sum() == pytest.approx(1)


def test_empty_training_and_scoring_inputs(spark):
    model = train_text_model(documents(spark, []))
    assert_scores(
        score_texts(documents(spark, EDGE_CASE_DOCUMENTS), model),
        EDGE_CASE_DOCUMENTS,
        build_reference_scorer([], 3),
    )
    assert_rows(score_texts(documents(spark, []), model), [])


def test_job_matches_unigram_sql_and_compresses_held_out_texts(spark, medium_dir):
    scored_df = document_scores(spark, medium_dir)
    assert_matches_sql(
        scored_df.drop("score", "bits_per_byte"), UNIGRAM_SCORES_SQL, medium_dir
    )
    assert scored_df.filter("held_out").agg({"bits_per_byte": "avg"}).first()[0] < 3
