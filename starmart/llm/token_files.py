"""Read and write files of range-coded token ids, sorted by ``doc_id``.

A file is a sequence of independent, checksummed blocks (see :mod:`starmart.llm.range_coder`), each stored with
its document ids and lengths. The container is uncompressed Parquet with one row per block, so Spark can
commit and split the files on any storage backend, and the index can be read without loading the blocks.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.arrays import Ragged, slice_batches
from starmart.llm.documents import text_digest, select_id_and_text
from starmart.llm.range_coder import CorruptBlockError, decode_block, encode_block
from starmart.llm.tokenization import (
    ID_TYPE,
    TEXT_SLICE_BYTES,
    Encoder,
    broadcast_tokenizer,
    with_global_starts,
)
from starmart.llm.workspace import Workspace

BLOCK_TOKENS = 1 << 21

_BLOCKS_SCHEMA = "part long, start long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_FILE_OPTIONS = {
    "compression": "none",
    # Rows are megabytes each, and by default the writer buffers 100 rows before checking the page size.
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each document and write its token ids, followed by ``end_id``, to a new directory.

    A block is closed at the first document boundary where it has at least ``block_tokens`` tokens. Null or
    empty text produces only ``end_id``. Documents are sorted by ``doc_id``, nulls first, with ties broken by
    a hash of the text. Duplicate rows are preserved, and other columns are ignored.
    """
    spark = docs.sparkSession
    sort_cols = ["doc_id", "digest"]
    sorted_docs = (
        select_id_and_text(docs)
        .withColumn("digest", text_digest())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
    )
    encode = partial(
        _encode, broadcast_tokenizer(spark, tokenizer_path), end_id, block_tokens
    )
    with Workspace(spark):
        sorted_docs.mapInArrow(encode, _BLOCKS_SCHEMA).write.options(
            **_FILE_OPTIONS
        ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's offset in the global token stream, and ``ids`` holds the token ids as
    little-endian unsigned 32-bit integers. Reading a corrupt block raises an error.
    """
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(path)
    return with_global_starts(blocks).mapInArrow(_decode, _DOCUMENTS_SCHEMA)


def _encode(
    tokenizer: Broadcast,
    end_id: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for documents in _group_into_blocks(
        _tokenize(Encoder(tokenizer), end_id, batches), block_tokens
    ):
        ids = Ragged.of_bytes(documents["ids"], ID_TYPE)
        list_offsets = [0, len(documents)]
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "start": [tokens_written],
                "n_tokens": [len(ids.values)],
                "doc_ids": pa.ListArray.from_arrays(list_offsets, documents["doc_id"]),
                "lengths": pa.ListArray.from_arrays(list_offsets, ids.lengths),
                "block": [encode_block(ids.values)],
            }
        )
        tokens_written += len(ids.values)


def _tokenize(
    encoder: Encoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, limit=TEXT_SLICE_BYTES):
        ids = encoder.encode(batch["text"]).ending_with(end_id)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": ids.lengths, "ids": ids.to_binary()}
        )


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents, yielding each batch as soon as it reaches ``block_tokens``, then flush the remainder."""
    buffer, remaining_tokens = [], block_tokens
    for batch in batches:
        while (running_totals := batch["n_tokens"].to_numpy().cumsum()).max(
            initial=0
        ) >= remaining_tokens:
            split_idx = running_totals.searchsorted(remaining_tokens) + 1
            yield pa.concat_batches([*buffer, batch[:split_idx]])
            batch = batch[split_idx:]
            buffer = []
            remaining_tokens = block_tokens
        buffer.append(batch)
        remaining_tokens -= running_totals.max(initial=0)
    if remaining_tokens < block_tokens:
        yield pa.concat_batches(buffer)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            ids = Ragged.of_lengths(
                decode_block(row["block"].as_py()), row["lengths"].values.to_numpy()
            )
            if ids.offsets[-1] != len(ids.values):
                raise CorruptBlockError(
                    "the lengths of a block's documents don't add up to its ids"
                )
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "start": row["start"].as_py() + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )
