"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1, and each bit has a linear classifier over hashed byte
n-grams (Dietterich and Bakiri, 1995). A text is assigned the language whose codeword minimizes the
exponential loss, with each bit weighted by its reliability for that language (loss-weighted decoding:
Escalera, Pujol and Radeva, 2010).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    collect_set,
    create_map,
    lit,
    pmod,
    struct,
    try_element_at,
    when,
)

from starmart.llm.arrays import Ragged, slice_batches
from starmart.llm.documents import text_digest, select_id_and_text
from starmart.llm.words import SPACE
from starmart.llm.workspace import Workspace

UNDETERMINED = "und"
# Limits the model size and the amount of data collected to the driver during training.
MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_LONGEST_NGRAM = 4
# Prepended to each text so that n-grams don't span adjacent texts.
_NGRAM_PADDING = " " * (_LONGEST_NGRAM - 1)
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else SPACE for byte in range(256)
)
_CHUNK_BYTES = 1 << 16
_RIDGE = 1e-3
# Margins have a magnitude of about 1 for texts in a language seen during training.
_LOSS_STEEPNESS = 2.0


@dataclass(frozen=True)
class LanguageModel:
    """Classifier ``weights`` for each codeword bit, and each bit's ``reliability`` for each of ``languages``."""

    languages: tuple[str, ...]
    weights: np.ndarray
    reliability: np.ndarray


def codewords(num_languages: int) -> np.ndarray:
    """Return one codeword row per language: an exhaustive code for up to five languages, else a Hadamard code."""
    language_ids = np.arange(num_languages)[:, None]
    if num_languages <= 5:
        bits = np.arange(1, max(2, 2**num_languages // 2)) >> language_ids & 1
    else:
        bits = (
            np.bitwise_count(
                np.arange(1, 1 << (num_languages - 1).bit_length()) & language_ids
            )
            & 1
        )
    return 2.0 * bits - 1


def decode(
    margins: np.ndarray, reliability: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode each row of margins, scoring codewords by inverse loss.

    Returns the best codeword's index, its normalized score, and its relative lead over the runner-up.
    """
    is_set = codewords(len(reliability)) > 0
    loss_if_set = np.exp(-_LOSS_STEEPNESS * margins.clip(-4, 4))
    scores = 1 / (
        loss_if_set @ (reliability * is_set).T
        + (1 / loss_if_set) @ (reliability * ~is_set).T
    )
    second_best, best = np.sort(np.pad(scores, ((0, 0), (1, 0))), axis=1)[:, -2:].T
    return scores.argmax(axis=1), best / scores.sum(axis=1), 1 - second_best / best


def train_language_model(
    docs: DataFrame, texts_per_language: int = 5000
) -> LanguageModel:
    """Train on documents that have a non-null ``lang`` and at least one letter in ``text``.

    ``texts_per_language`` caps the expected sample size per language. Texts are sampled by hash and
    deduplicated, so the model is independent of row order and duplicate counts.
    Returns an empty model if no documents qualify.
    """
    labelled = docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    text_counts = dict(
        labelled.groupBy("lang")
        .agg(approx_count_distinct(text_digest()))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    text_count = try_element_at(
        create_map(*(lit(item) for pair in text_counts.items() for item in pair)),
        "lang",
    )
    is_sampled = (
        pmod(text_digest(), text_count) < texts_per_language
        if text_counts
        else lit(False)
    )
    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.stage(
            labelled.filter(is_sampled).distinct(), languages=collect_set("lang")
        )
        languages = tuple(sorted(sample.metrics["languages"]))
        if not languages:
            return LanguageModel((), np.empty((0, 0)), np.empty((0, 0)))
        indexed = sample.rows.withColumn(
            "lang", array_position(lit(list(languages)), col("lang")) - 1
        )
        weights = _fit_least_squares(_ngram_counts(indexed, len(languages)))
        return LanguageModel(
            languages, weights, _reliability(indexed, weights, len(languages))
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Predictions use the full ``text`` and no other column. A prediction is ambiguous if the best codeword's
    relative lead over the runner-up is below ``min_lead``; ties are broken alphabetically. Texts that are null
    or contain no letters are labelled ``und`` and ambiguous with score 0, as are all texts if the model is empty.
    """
    prediction = _predict_language(docs.sparkSession, model, min_lead).alias("verdict")
    return (
        select_id_and_text(docs)
        .select("doc_id", prediction)
        .select("doc_id", "verdict.*")
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Filter to documents with an unambiguous language prediction, preserving all columns.

    If the model is empty, only documents without any letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    return docs.filter(
        ~_predict_language(docs.sparkSession, model, min_lead)["ambiguous"]
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}").eqNullSafe(True)


def _normalize_letters(texts: pa.Array) -> Ragged:
    """Return each text as padded lowercase bytes, collapsing each run of ASCII non-letters to one space."""
    rows = Ragged.of_bytes(
        pc.binary_replace_slice(
            pc.utf8_lower(texts.fill_null("")), 0, 0, _NGRAM_PADDING
        )
    )
    rows = rows.with_values(
        np.frombuffer(rows.values.tobytes().translate(_LETTERS_ONLY), np.uint8)
    )
    is_letter = rows.values != SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[rows.offsets[:-1, None] + np.arange(len(_NGRAM_PADDING))] = True
    return rows.filter(keep_mask)


def _ngrams(rows: Ragged) -> Iterator[tuple[Ragged, np.ndarray]]:
    """Yield the rows in chunks, along with the hashed n-gram at each byte offset for each n."""
    windows = np.ndarray(
        len(rows.values),
        "<u4",
        rows.values.tobytes() + _NGRAM_PADDING.encode(),
        strides=(1,),
    )
    masks = np.array([[256**n - 1] for n in range(1, _LONGEST_NGRAM + 1)], np.uint32)
    for start in range(0, len(windows), _CHUNK_BYTES):
        chunk = windows[start : start + _CHUNK_BYTES]
        features = (chunk & masks) * np.uint32(0x9E3779B1) >> np.uint32(
            32 - _FEATURE_BITS
        )
        yield Ragged(
            chunk, (rows.offsets - start).clip(0, len(chunk))
        ), features.astype(np.intp)


def _margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute each bit classifier's margin on each text as the mean weight of the text's n-grams."""
    rows = _normalize_letters(texts)
    sums = sum(
        np.column_stack(
            [
                chunk.sum_by_row(bit_weights.take(features).sum(axis=0))
                for bit_weights in weights
            ]
        )
        for chunk, features in _ngrams(rows)
    )
    return sums / (_LONGEST_NGRAM * rows.lengths[:, None])


def _ngram_counts(sample: DataFrame, num_languages: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in slice_batches(batches):
            for language in pc.unique(batch["lang"]).to_pylist():
                for _, features in _ngrams(
                    _normalize_letters(
                        batch["text"].filter(pc.equal(batch["lang"], language))
                    )
                ):
                    totals[language] += np.bincount(
                        features.ravel(), minlength=1 << _FEATURE_BITS
                    )
        for language, counts in totals.items():
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": (language << _FEATURE_BITS) + feature_ids,
                    "count": counts[feature_ids],
                }
            )

    return _sum_cell_counts(
        sample.mapInArrow(count_ngrams, "cell long, count long"),
        (num_languages, 1 << _FEATURE_BITS),
    )


def _fit_least_squares(counts: np.ndarray) -> np.ndarray:
    """Fit minimum-variance weights for each bit so that each language's mean margin matches its codeword bit."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    scaled = frequencies / (frequencies.mean(axis=0) + 1 / counts.sum())
    gram_matrix = scaled @ frequencies.T + _RIDGE * np.eye(len(counts))
    return (np.linalg.solve(gram_matrix, codewords(len(counts))).T @ scaled).astype(
        np.float32
    )


def _reliability(
    sample: DataFrame, weights: np.ndarray, num_languages: int
) -> np.ndarray:
    """Compute each bit classifier's accuracy per language, normalized to sum to 1 within each language."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(weights)
    codebook = codewords(num_languages)

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        correct_counts = np.zeros(codebook.shape, np.int64)
        for batch in slice_batches(batches):
            labels = batch["lang"].to_numpy()
            np.add.at(
                correct_counts,
                labels,
                _margins(batch["text"], broadcast_weights.value) * codebook[labels] > 0,
            )
        yield pa.record_batch(
            {"cell": np.arange(correct_counts.size), "count": correct_counts.ravel()}
        )

    correct_counts = (
        _sum_cell_counts(
            sample.mapInArrow(count_correct, "cell long, count long"), codebook.shape
        )
        + 1
    )
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def _sum_cell_counts(partial_counts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum per-partition cell counts and collect them into a dense matrix."""
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    matrix = np.zeros(shape)
    matrix.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return matrix


def _predict_language(
    spark: SparkSession, model: LanguageModel, min_lead: float
) -> Column:
    undetermined = struct(
        lit(UNDETERMINED).alias("lang_pred"),
        lit(0.0).alias("score"),
        lit(True).alias("ambiguous"),
    )
    if not model.languages:
        return undetermined
    broadcast_model = spark.sparkContext.broadcast(
        (model.languages, model.weights, model.reliability)
    )

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def classify(texts: pa.Array) -> pa.Array:
        languages, weights, reliability = broadcast_model.value
        chunks = slice_batches([pa.record_batch({"text": texts})])
        best_index, score, lead = decode(
            np.vstack([_margins(chunk["text"], weights) for chunk in chunks]),
            reliability,
        )
        fields = {
            "lang_pred": pa.array(languages).take(best_index),
            "score": score,
            "ambiguous": lead < min_lead,
        }
        return pa.record_batch(fields).to_struct_array()

    return when(_has_letter(), classify("text")).otherwise(undetermined)
