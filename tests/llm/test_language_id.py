import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from starmart.llm.language_id import (
    codewords,
    decode,
    identify_languages,
    keep_identified,
    train_language_model,
)
from starmart.llm.queries import document_languages
from starmart.sources.extracts import read_extract
from tests.comparison import assert_rows, collect_multiset
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text

# Synthetic languages with overlapping alphabets.
ALPHABETS = {
    "aa": "abcdeo",
    "bb": "defgia",
    "cc": "ijklmu",
    "dd": "mnopqe",
    "ee": "rstuva",
    "el": "αβγδεο",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for doc_id in range(60)
    ]
    edge_case_rows = [(None, None, "aa"), (1, "12345", "zz"), (2, "no label", None)]
    return train_language_model(
        documents(spark, rows + edge_case_rows), texts_per_language=30
    )


def test_identifies_held_out_documents(spark, large_dir):
    labels_df = read_extract(spark, large_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        document_languages(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy_expr, ambiguous_rate_expr = (
        avg(expr(condition).cast("int"))
        for condition in ("lang = lang_pred", "ambiguous")
    )
    row_count, accuracy, ambiguous_rate = held_out_df.agg(
        count("*"), accuracy_expr, ambiguous_rate_expr
    ).first()
    assert row_count == pytest.approx(labels_df.count() / 5, rel=0.1)
    assert accuracy >= 0.99
    assert ambiguous_rate <= 0.01


def test_predicts_from_full_text_and_flags_mixed_languages(spark, model):
    rng = random.Random(4)
    unambiguous = {
        doc_id: (generate_text(rng, 30, alphabet).upper(), lang)
        for doc_id, (lang, alphabet) in enumerate(ALPHABETS.items())
    }
    unambiguous[10] = (
        generate_text(rng, 5000, ALPHABETS["aa"])
        + " "
        + generate_text(rng, 60_000, ALPHABETS["ee"]),
        "ee",
    )
    mixed_text = (
        generate_text(rng, 3000, ALPHABETS["aa"])
        + " "
        + generate_text(rng, 3000, ALPHABETS["cc"])
    )
    mislabelled_rows = [
        (doc_id, text, "zz") for doc_id, (text, _) in unambiguous.items()
    ]
    docs_df = documents(spark, [*mislabelled_rows, (11, mixed_text), (12, "1 + 1")])
    assert model.languages == tuple(ALPHABETS)
    predictions_df = (
        identify_languages(docs_df, model)
        .filter("NOT ambiguous")
        .select("doc_id", "lang_pred")
    )
    assert_rows(
        predictions_df, [(doc_id, lang) for doc_id, (_, lang) in unambiguous.items()]
    )
    assert collect_multiset(keep_identified(docs_df, model)) == collect_multiset(
        docs_df.filter("doc_id <= 10")
    )


def test_edge_case_predictions_are_independent_of_partitioning(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "12 + 34 = ?! 🎓")]
    single_partition_df, multi_partition_df = (
        identify_languages(documents(spark, rows, n), model) for n in (1, 7)
    )
    rounded_score = F.round("score", 9)
    assert collect_multiset(
        single_partition_df.withColumn("score", rounded_score)
    ) == collect_multiset(multi_partition_df.withColumn("score", rounded_score))
    assert single_partition_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert_rows(
        single_partition_df.filter("lang_pred = 'und'"),
        [(doc_id, "und", 0.0, True) for doc_id in (9001, 9002, 9003, None, 1)],
    )


def test_training_on_single_language_or_empty_corpus(spark, model):
    docs_df = documents(spark, [(1, "some text", "xx"), (2, "42", "xx")])
    empty_df = documents(spark, [])
    assert_rows(
        identify_languages(docs_df, train_language_model(docs_df)),
        [(1, "xx", 1.0, False), (2, "und", 0.0, True)],
    )
    empty_model = train_language_model(empty_df)
    assert_rows(
        identify_languages(docs_df, empty_model),
        [(1, "und", 0.0, True), (2, "und", 0.0, True)],
    )
    assert_rows(keep_identified(docs_df, empty_model).select("doc_id"), [(1,)])
    assert_rows(identify_languages(empty_df, model), [])


@pytest.mark.parametrize("languages", [4, 5, 6, 17, 256])
def test_decode_corrects_single_bit_errors(languages):
    codebook = codewords(languages)
    for bit in range(codebook.shape[1]):
        decoded, _, _ = decode(
            np.where(np.arange(codebook.shape[1]) == bit, -codebook, codebook),
            np.ones(codebook.shape),
        )
        assert decoded.tolist() == list(range(languages))


def test_decode_downweights_unreliable_bits():
    codebook = codewords(4)
    differing_bits = np.flatnonzero(codebook[0] != codebook[1])
    margins = codebook[:1].copy()
    reliability = np.ones(codebook.shape)
    margins[0, differing_bits[:3]] *= -1
    assert decode(margins, reliability)[0] == 1
    reliability[0, differing_bits[:3]] = 0.01
    assert decode(margins, reliability / reliability.sum(axis=1, keepdims=True))[0] == 0


def test_training_sample_ignores_duplicates_and_texts_without_letters(spark):
    # Synthetic languages with two texts each.
    rows = [
        ("abba baba", "aa"),
        ("baab abab", "aa"),
        ("xyzzy zyx", "xx"),
        ("yzzy xyx", "xx"),
    ]
    docs_df = spark.createDataFrame(rows, "text string, lang string")
    duplicates_df = spark.range(20_000).selectExpr("'abba baba'", "'aa'")
    numeric_df = spark.range(20_000).selectExpr("string(id)", "'xx'")
    noisy_model = train_language_model(
        docs_df.union(duplicates_df).union(numeric_df), texts_per_language=10
    )
    assert noisy_model.languages == ("aa", "xx")
    assert np.array_equal(
        noisy_model.weights,
        train_language_model(docs_df, texts_per_language=10).weights,
    )
