"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and
``benchmark.parquet``. Every stage except the last preserves the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.language_id import keep_identified, train_language_model
from starmart.llm.line_dedup import drop_repeated_lines
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.queries import PACKING_END_ID, SEQUENCE_LENGTH, VOCABULARY
from starmart.llm.tokenization import tokenizer_file
from starmart.sources.extracts import read_extract
from starmart.storage.scratch import stage


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labels, then drop documents with no letters or no clear language.

    Unlabelled documents are classified too. If no document has a label, all that contain a letter are kept.
    """
    return keep_identified(docs, train_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line sequence, drop null or blank documents and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_extract(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each segment with its token ids and their checksum."""
    segments = pack_documents(
        docs, tokenizer_file(VOCABULARY), SEQUENCE_LENGTH, PACKING_END_ID
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *segments.columns[3:]
    )


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is staged in shared storage until the next one is written."""
    (_, first_stage), *remaining_stages = STAGES
    result = stage(first_stage(spark, read_extract(spark, sf_dir, "documents"), sf_dir))
    for _, stage_fn in remaining_stages:
        with result as previous:
            result = stage(stage_fn(spark, previous.rows, sf_dir))
    return result.rows
