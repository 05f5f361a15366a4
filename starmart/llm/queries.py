"""Corpus processing jobs. Each applies one operator to a full table read from ``<data_dir>/<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    transform,
)

from starmart.llm import warc
from starmart.llm.decontamination import find_contamination
from starmart.llm.documents import is_held_out
from starmart.llm.embedding_dedup import embedding_groups
from starmart.llm.language_id import identify_languages, train_language_model
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.lm_scoring import score_texts, train_text_model
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.packing import pack_documents
from starmart.llm.secret_rules import GENERIC_RULES
from starmart.llm.secret_scan import find_secrets
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenization import tokenizer_file
from starmart.sources.extracts import read_extract
from starmart.storage.scratch import new_folder

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
PACKING_END_ID = 0
TOKEN_FILE_END_ID = 2


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, which share 75% of their five-word shingles."""
    return near_duplicate_groups(read_extract(spark, data_dir, "documents")).drop("key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% marked ``held_out`` are excluded from training."""
    docs = read_extract(spark, data_dir, "documents")
    held_out = is_held_out(5)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``spans``, with counts and a digest for the three generic kinds."""
    kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(
        read_extract(spark, data_dir, "documents"), whole_match=True
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive_dir = new_folder(spark, "web_archive")
    warc.write_archive(read_extract(spark, data_dir, "pages"), archive_dir)
    index = warc.index_records(warc.read_archive(spark, archive_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed, and the positions of those runs."""
    deduplicated = remove_repeated_lines(read_extract(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "removed_lines", "removed_runs")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability. The 10% marked ``held_out`` are excluded from training."""
    docs = read_extract(spark, data_dir, "documents")
    held_out = is_held_out(10)
    model = train_text_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    docs = read_extract(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, tokenizer_file(VOCABULARY), SEQUENCE_LENGTH, PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and the closest match."""
    result = find_contamination(
        read_extract(spark, data_dir, "documents"),
        read_extract(spark, data_dir, "benchmark"),
    )
    result = result.withColumns(
        {"n_items": size("matches").cast("long"), "closest": get("matches", 0)}
    )
    return result.select("doc_id", "contaminated", "n_items", "closest.*")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to range-coded token files, read them back and return each one's offset and checksum."""
    folder = new_folder(spark, "token_files")
    write_token_files(
        read_extract(spark, data_dir, "documents"),
        folder,
        tokenizer_file(VOCABULARY),
        TOKEN_FILE_END_ID,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors, which have the same label and a cosine similarity of at least 0.98."""
    return embedding_groups(read_extract(spark, data_dir, "embeddings"))
