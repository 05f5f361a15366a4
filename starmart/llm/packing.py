"""Pack documents into training sequences by concatenating their tokens and splitting into fixed-size windows.

The first pass tokenizes and counts tokens within each partition. Prefix sums over the partition totals
give every document its offset in the global token stream, and the second pass splits at window boundaries.
No tokens are shuffled, and only the last sequence has any padding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from starmart.llm.arrays import slice_batches
from starmart.llm.documents import select_id_and_text
from starmart.llm.tokenization import (
    ID_BYTES,
    TEXT_SLICE_BYTES,
    Encoder,
    broadcast_tokenizer,
    with_global_starts,
)
from starmart.llm.workspace import Workspace
from starmart.storage.scratch import materialize

_TOKENS_SCHEMA = "doc_id long, part long, start long, n_tokens long, ids binary"
# Exploding copies the source row for every piece, so long documents are split into coarse chunks first.
_WINDOWS_PER_CHUNK = 64


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents, split them at sequence boundaries and return one row per piece.

    Each document ends with ``end_id`` and has ``doc_tokens`` tokens in total. A piece's ``ids`` holds
    ``length`` of them, beginning at ``start``, as little-endian 32-bit integers. The piece is placed at
    ``offset`` in sequence ``sequence_id``. Documents are packed in input partition and row order. Null or
    empty text yields only the end id, duplicate rows are each packed, null ids are passed through, and
    other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = docs.sparkSession
    tokenize = partial(_tokenize, broadcast_tokenizer(spark, tokenizer_path), end_id)
    # Materialize so that both passes see the same row order, even after an executor is lost.
    with Workspace(spark):
        tokens = materialize(
            select_id_and_text(docs).mapInArrow(tokenize, _TOKENS_SCHEMA)
        )
    unsplit_docs = with_global_starts(tokens).withColumns(
        {
            "place": col("start"),
            "start": lit(0),
            "length": col("n_tokens"),
            "doc_tokens": col("n_tokens"),
        }
    )
    return _split_pieces(
        sequence_length,
        _split_pieces(sequence_length * _WINDOWS_PER_CHUNK, unsplit_docs),
    ).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        expr(f"place DIV {sequence_length}").alias("sequence_id"),
        (col("place") % sequence_length).alias("offset"),
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, padded ``ids`` and piece ``boundaries``.

    A sequence whose length is a power of two needs no padding.
    """
    boundary = struct("offset", "length", "doc_id", "start").alias("boundary")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(boundary, "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padded = rpad(
        ids,
        (padded_length * ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.withColumns(
        {"ids": padded, "boundaries": col("pieces.boundary")}
    ).drop("pieces")


def _tokenize(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder, token_offset = Encoder(tokenizer), 0
    for batch in slice_batches(batches, limit=TEXT_SLICE_BYTES):
        ids = encoder.encode(batch["text"]).ending_with(end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), TaskContext.get().partitionId()),
                "start": token_offset + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(),
            }
        )
        token_offset += len(ids.values)


def _split_pieces(window_size: int, pieces: DataFrame) -> DataFrame:
    """Split pieces at every multiple of ``window_size``. The ``place`` column is the global token offset."""
    offset = col("place")
    end = col("place") + col("length")
    window_starts = explode(
        sequence(offset - offset % window_size, end - 1, lit(window_size))
    )
    new_offset = greatest(offset, "edge")
    length = least(end, col("edge") + window_size) - new_offset
    ids = substring(
        "ids",
        ((new_offset - offset) * ID_BYTES + 1).cast("int"),
        (length * ID_BYTES).cast("int"),
    )
    split_columns = {
        "place": new_offset,
        "start": col("start") + new_offset - offset,
        "length": length,
        "ids": ids,
    }
    return (
        pieces.withColumn("edge", window_starts).withColumns(split_columns).drop("edge")
    )
