"""Shared helpers for operators on DataFrames with ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, crc32, struct, xxhash64

from starmart.llm.sieve import split_by_bloom_filter
from starmart.operators.joins import salted_join
from starmart.operators.salting import Salting


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def text_digest() -> Column:
    return xxhash64("text")


def document_key(digest: Column | None = None) -> Column:
    """Build a key that distinguishes documents even if ``doc_id`` is null or duplicated. Identical rows share a key."""
    return concat_ws(
        ":", col("doc_id").cast("long"), text_digest() if digest is None else digest
    )


def join_findings(docs: DataFrame, key: Column, findings: DataFrame) -> DataFrame:
    """Left join documents to ``findings`` on ``key``, nesting the original columns in a ``document`` struct.

    A Bloom filter limits the shuffle to documents that may match. ``findings`` should be materialized to storage.
    """
    candidates, unmatched = split_by_bloom_filter(
        docs.select(key.alias("key"), struct("*").alias("document")), findings, "key"
    )
    joined = salted_join(
        candidates,
        findings.hint("shuffle_merge"),
        "key",
        "left",
        Salting.measure(candidates, "key"),
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto ``df`` by ``key``. Duplicate texts are reduced before the shuffle."""
    candidate_texts, _ = split_by_bloom_filter(texts, df, "key")
    return df.join(candidate_texts.dropDuplicates(["key"]).hint("shuffle_merge"), "key")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``num_folds``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)
