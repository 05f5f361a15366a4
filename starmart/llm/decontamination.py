"""Detect benchmark contamination in training documents, including edited copies of benchmark items.

Each item's rare word n-grams serve as *seeds*. A join on seeds generates candidate passage-item pairs,
which are verified with Smith-Waterman alignment. Word comparison ignores case and ASCII
punctuation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from starmart.llm.alignment import GAP, MATCH, Alignment, align
from starmart.llm.arrays import Ragged, slice_batches
from starmart.llm.documents import (
    text_digest,
    select_id_and_text,
    join_findings,
    join_texts,
)
from starmart.llm.features import count_features
from starmart.llm.linking import with_group_totals
from starmart.llm.sieve import might_contain, broadcast_bloom_filter
from starmart.llm.words import ngrams, normalized_words
from starmart.llm.workspace import Workspace
from starmart.operators.joins import join_small_right
from starmart.storage.scratch import materialize

# Smoothing prior added to the total word count, so that words do not appear common in a tiny corpus.
_PRIOR_WORDS = 100_000
_OTHER_WORD = 0
_MATCHES = pa.schema(
    {"key": pa.int64(), "similarity": pa.float64()}
    | dict.fromkeys(
        ["item_id", "alignment_score", "first_word", "end_word"], pa.int64()
    )
)
_MATCHES_SCHEMA = "key long, similarity double, item_id long, alignment_score long, first_word long, end_word long"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for selecting seeds and accepting alignments.

    An n-gram of ``seed_words`` words is rare if it has at least ``seed_bits`` of information, based on corpus word
    frequencies, and occurs in at most ``items_per_seed`` items. Even a heavily duplicated leak therefore stays
    rare. Each item's ``least_seeds`` rarest n-grams are always seeds, so verbatim copies are always found.

    Alignment scores 2 per matching word and -1 per substitution, insertion or deletion. A match must reach
    ``min_similarity`` times the perfect score, or the score of ``sufficient_words`` matching words. Short items
    must also reach the score of ``least_words`` matching words, or match in full.
    """

    seed_words: int = 3
    seed_bits: float = 24.0
    items_per_seed: int = 32
    least_seeds: int = 3
    min_similarity: float = 0.5
    sufficient_words: int = 13
    least_words: int = 8

    def least_score(self, item_length: int) -> float:
        required_words = min(self.min_similarity * item_length, self.sufficient_words)
        return MATCH * max(required_words, min(item_length, self.least_words))


DEFAULT_RULES = MatchRules()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``matches`` (most similar first) for each document.

    ``benchmark`` must have ``item_id`` and ``text``. Each match is an item's best alignment: ``similarity`` (0 to
    1), ``item_id``, ``alignment_score``, and the document span ``first_word`` (0-based) to ``end_word`` (exclusive).
    Items with identical words are deduplicated to the lowest id, and items shorter than a seed are ignored.
    Null or empty documents are not flagged, duplicate rows are preserved, and other columns are ignored.
    """
    joined = join_findings(
        select_id_and_text(docs),
        text_digest(),
        _matches_by_text(docs, benchmark, rules),
    )
    matches = col("matches")
    return joined.select(
        "document.doc_id",
        matches.isNotNull().alias("contaminated"),
        coalesce(matches, array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    flagged = _matches_by_text(docs, benchmark, rules).select(
        "key", lit(True).alias("contaminated")
    )
    return (
        join_findings(docs, text_digest(), flagged)
        .filter(col("contaminated").isNull())
        .select("document.*")
    )


def _matches_by_text(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return ``matches`` per contaminated text, with its digest as ``key``. Duplicate texts are aligned only once."""
    texts = select_id_and_text(docs).select(text_digest().alias("key"), "text")
    with Workspace(docs.sparkSession) as workspace:
        items = workspace.keep(_distinct_items(benchmark, rules))
        seeds = workspace.keep(_rare_seeds(workspace, items, texts, rules))
        hits = texts.mapInArrow(
            partial(_find_seed_hits, broadcast_bloom_filter(seeds, "seed"), rules),
            "key long, seed long, position long",
        )
        pairs = join_small_right(hits, seeds, "seed", "inner").groupBy("key", "item")
        pairs = workspace.keep(
            pairs.agg(sort_array(collect_set("position")).alias("positions"))
        )
        candidates = join_small_right(
            pairs, items.drop("runs"), "item", "inner"
        ).groupBy("key")
        candidates = candidates.agg(
            collect_list(struct("item_id", "words", "positions")).alias("items")
        )
        matches = join_texts(workspace.keep(candidates), texts).mapInArrow(
            partial(_align_all, rules), _MATCHES_SCHEMA
        )
        sorted_matches = sort_array(
            collect_list(struct(*_MATCHES.names[1:])), asc=False
        )
        return materialize(matches.groupBy("key").agg(sorted_matches.alias("matches")))


def _distinct_items(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Deduplicate items by ``words``, adding a unique ``item`` id and n-gram hashes in ``runs``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = normalized_words(batch["text"])
            hash_lists = (
                _as_signed(hashes).to_lists()
                for hashes in (words, ngrams(words, rules.seed_words))
            )
            yield pa.record_batch(
                [batch["item_id"], *hash_lists], ["item_id", "words", "runs"]
            )

    items = benchmark.select(col("item_id").cast("long"), "text")
    items = items.mapInArrow(
        tokenize, "item_id long, words array<long>, runs array<long>"
    )
    items = items.filter(size("words") >= rules.seed_words).groupBy("words", "runs")
    return items.agg(F.min("item_id").alias("item_id")).withColumn(
        "item", monotonically_increasing_id()
    )


def _rare_seeds(
    workspace: Workspace, items: DataFrame, texts: DataFrame, rules: MatchRules
) -> DataFrame:
    tokens = items.select("item", posexplode(arrays_zip("words", "runs")))
    tokens = tokens.select(
        "item", "pos", col("col.words").alias("key"), col("col.runs").alias("seed")
    )
    vocabulary = broadcast_bloom_filter(tokens, "key")

    def extract_benchmark_words(batch: pa.Array) -> Ragged:
        words = _as_signed(normalized_words(batch))
        return words.with_values(
            np.where(might_contain(vocabulary, words.values), words.values, _OTHER_WORD)
        )

    counts = workspace.stage(
        count_features(texts, extract_benchmark_words), words=F.sum("count")
    )
    word_bits = log2(
        ((counts.metrics["words"] or 0) + _PRIOR_WORDS) / (zeroifnull("count") + 1)
    )
    ngram_window = (
        Window.partitionBy("item").orderBy("pos").rowsBetween(0, rules.seed_words - 1)
    )
    seeds = join_small_right(tokens, counts.rows, "key").withColumn(
        "bits", F.sum(word_bits).over(ngram_window)
    )
    seeds = workspace.keep(
        seeds.filter(col("seed").isNotNull())
        .groupBy("item", "seed")
        .agg(F.max("bits").alias("bits"))
    )
    rarity_rank = row_number().over(
        Window.partitionBy("item").orderBy("items", desc("bits"), "seed")
    )
    is_rare = (col("bits") >= rules.seed_bits) & (col("items") <= rules.items_per_seed)
    ranked = with_group_totals(seeds, "seed", items=count("*")).withColumn(
        "rarity", rarity_rank
    )
    return ranked.filter(is_rare | (col("rarity") <= rules.least_seeds)).select(
        "seed", "item"
    )


def _as_signed(hashes: Ragged) -> Ragged:
    return hashes.with_values(hashes.values.view(np.int64))


def _find_seed_hits(
    sieve: Broadcast, rules: MatchRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's n-grams that pass the seed Bloom filter, with their starting word positions."""
    for batch in slice_batches(batches):
        ngram_hashes = _as_signed(
            ngrams(normalized_words(batch["text"]), rules.seed_words)
        )
        hits = np.flatnonzero(might_contain(sieve, ngram_hashes.values))
        row = ngram_hashes.offsets.searchsorted(hits, side="right") - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(row),
                "seed": ngram_hashes.values[hits],
                "position": hits - ngram_hashes.offsets[row],
            }
        )


def _align_all(
    rules: MatchRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        matches = []
        for key, words, items in zip(
            batch["key"],
            _as_signed(normalized_words(batch["text"])),
            batch["items"],
            strict=True,
        ):
            for item in items:
                item_words, positions = (
                    item[name].values.to_numpy() for name in ("words", "positions")
                )
                alignments = _align_passages(
                    item_words, words, positions, rules.least_score(len(item_words))
                )
                if best := max(
                    alignments, key=lambda alignment: alignment.score, default=None
                ):
                    similarity = best.score / (MATCH * len(item_words))
                    matches.append(
                        (key.as_py(), similarity, item["item_id"].as_py(), *best)
                    )
        yield pa.RecordBatch.from_struct_array(pa.array(matches, pa.struct(_MATCHES)))


def _align_passages(
    item: np.ndarray, words: np.ndarray, positions: np.ndarray, min_score: float
) -> Iterator[Alignment]:
    """Align an item around each cluster of seed positions, in a window that covers any positive-scoring alignment."""
    max_span = len(item) * (1 - MATCH // GAP)
    for cluster in np.split(
        positions, np.flatnonzero(np.diff(positions) > 2 * max_span) + 1
    ):
        start = max(int(cluster[0]) - max_span, 0)
        if alignment := align(item, words[start : cluster[-1] + max_span], min_score):
            yield Alignment(
                alignment.score, start + alignment.start, start + alignment.end
            )
