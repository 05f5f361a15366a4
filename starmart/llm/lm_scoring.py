"""Text scoring by compressibility under a pretrained PPM model, with a word-unigram baseline.

Both models are count tables over all training texts. Neither is pruned, collected or broadcast:
the trie is evaluated one branch at a time, and the weights are joined to the texts that need them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, shiftright

from starmart.llm import ppm
from starmart.llm.arrays import Ragged, groups
from starmart.llm.features import BATCH_BYTES, Weighting, count_features, sum_weights
from starmart.llm.words import whitespace_words
from starmart.llm.workspace import Workspace
from starmart.storage.scratch import materialize, stage

_END_OF_TEXT = 0
_PSEUDO_COUNT = 0.1
# Contexts of up to this many symbols (at most 257**2 paths) are broadcast to every task.
_SHARED_ORDER = 1


@dataclass(frozen=True)
class TextModel:
    """PPM and unigram models, stored as DataFrames of ``key`` and ``count``.

    ``paths`` counts the full-depth trie paths, and ``words`` counts tokens, including the end-of-text token.
    """

    order: int
    paths: DataFrame
    words: DataFrame
    tokens: int
    distinct_tokens: int


def train_text_model(docs: DataFrame, order: int = 3) -> TextModel:
    """Train both models on ``text`` by counting each byte with its preceding ``order`` bytes, and each word.

    Null texts are treated as empty, and duplicate rows are counted each time. Empty input yields uniform models.
    """
    if not _SHARED_ORDER < order <= 5:
        raise ValueError("the order must be from 2 to 5")
    with Workspace(docs.sparkSession):
        paths = materialize(count_features(docs, partial(ppm.paths_of, order)))
        words = stage(
            count_features(docs, _tokens), tokens=F.sum("count"), distinct=count("*")
        )
    return TextModel(
        order,
        paths,
        words.rows,
        words.metrics["tokens"] or 0,
        words.metrics["distinct"],
    )


def score_texts(
    docs: DataFrame, model: TextModel, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return each document's ``doc_id`` and the log10 probability of its text, including the end-of-text token.

    ``score`` comes from the PPM model, and ``bits_per_byte`` expresses it as a code length. ``base_score`` comes
    from the unigram model with add-0.1 smoothing; ``n_known`` of the text's ``n_tokens`` are in its vocabulary.
    Null texts are scored as empty, duplicate rows produce duplicate results, and other columns are ignored.
    """
    log_total = math.log10(model.tokens + _PSEUDO_COUNT * (model.distinct_tokens + 1))
    word_weights = model.words.select(
        "key", (log10(col("count") + _PSEUDO_COUNT) - log_total).alias("weight")
    )
    weightings = {
        "words": Weighting(_tokens, lambda _: word_weights),
        "paths": Weighting(
            partial(ppm.paths_of, model.order), partial(_path_weights, model)
        ),
    }
    oov_count = col("words.features") - col("words.known")
    return sum_weights(docs, weightings, batch_bytes).select(
        "doc_id",
        col("words.features").alias("n_tokens"),
        col("words.known").alias("n_known"),
        (
            col("words.weight") + oov_count * (math.log10(_PSEUDO_COUNT) - log_total)
        ).alias("base_score"),
        col("paths.weight").alias("score"),
        (-math.log2(10) * col("paths.weight") / col("paths.features")).alias(
            "bits_per_byte"
        ),
    )


def _tokens(texts: pa.Array) -> Ragged:
    words = whitespace_words(texts)
    return words.with_values(words.values.view(np.int64)).ending_with(_END_OF_TEXT)


def _path_weights(model: TextModel, wanted: DataFrame) -> DataFrame:
    """Compute the log10 probability of each path in ``wanted``.

    Longer contexts that end in the same two symbols form one trie branch, which has at most
    ``257 ** (order - 1)`` paths regardless of corpus size.
    """
    order = model.order
    shared_mask = ppm.path_mask(_SHARED_ORDER)
    root_counts = (
        model.paths.groupBy(col("key").bitwiseAND(shared_mask)).sum("count").toArrow()
    )
    broadcast_counts = wanted.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in root_counts.columns]
    )

    def score_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_levels = ppm.extend_levels([], *broadcast_counts.value, _SHARED_ORDER)
        for branch in groups(batches, ["branch"]):
            paths = branch["key"].to_numpy()
            counts = branch["count"].to_numpy()
            levels = ppm.extend_levels(
                shared_levels, paths[counts > 0], counts[counts > 0], order
            )
            yield pa.record_batch(
                {"key": paths, "weight": ppm.log10_probabilities(levels, paths)}
            )

    paths = model.paths.unionByName(wanted.withColumn("count", lit(0)))
    paths = paths.groupBy("key").agg(F.sum("count").alias("count"))
    branches = paths.withColumn(
        "branch", shiftright("key", ppm.SYMBOL_BITS).bitwiseAND(shared_mask)
    )
    return (
        branches.repartition("branch")
        .sortWithinPartitions("branch")
        .mapInArrow(score_branches, "key long, weight double")
    )
