"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from array import array
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from tokenizers import Tokenizer

from starmart.llm.arrays import Ragged
from starmart.llm.words import SPACE
from starmart.storage import files

# Token ids are packed into binary values as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4
TEXT_SLICE_BYTES = 2 << 20

_REMEMBERED_BYTES = 2 << 20
_PIECES_PER_CALL = 64
# A space followed by letters, limited to scripts that are classified the same in every Unicode version.
_PLAIN_WORD = r"^ [^\PL\x{0530}-\x{10FFFF}]+\z"
# Byte class flags. Bytes that can start a UTF-8 whitespace character are not flagged as visible.
_LETTER, _OTHER_ASCII, _VISIBLE = 1, 2, 4
_BYTE_CLASSES = bytes(
    (byte < 0x80) * (_LETTER if chr(byte).isalpha() else _OTHER_ASCII)
    | (byte > SPACE and byte not in (0xC2, 0xE1, 0xE2, 0xE3)) * _VISIBLE
    for byte in range(256)
)


def tokenizer_file(name: str) -> str:
    """Return the URI of a file in the local directory set by the ``TOKENIZER_DIR`` environment variable."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file so that executors don't need access to it."""
    tokenizer_json = files.read_text(spark, path)
    if tokenizer_json is None:
        raise FileNotFoundError(path)
    return spark.sparkContext.broadcast(
        (tokenizer_json, _token_lengths(json.loads(tokenizer_json)))
    )


def with_global_starts(rows: DataFrame) -> DataFrame:
    """Convert ``start`` from a token offset within each ``part`` to a global offset from the start of part 0.

    Each part is one task's output partition, so the prefix sum runs over only one row per task.
    """
    totals = (
        rows.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .toArrow()
        .sort_by("part")
    )
    sizes = totals["total"].to_numpy()
    offsets = rows.sparkSession.createDataFrame(
        pa.table({"part": totals["part"], "before": sizes.cumsum() - sizes})
    )
    return (
        rows.join(broadcast(offsets), "part")
        .withColumn("start", col("start") + col("before"))
        .drop("before")
    )


def _token_lengths(config: dict) -> np.ndarray | None:
    """Return the byte length of each token for a plain byte-level BPE, or None for any other tokenizer."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
    )
    return (
        np.bincount(
            list(model["vocab"].values()), list(map(len, model["vocab"]))
        ).astype(int)
        if is_plain
        else None
    )


def _byte_characters() -> np.ndarray:
    """Return the byte-level BPE byte-to-Unicode table: printable bytes map to themselves, others to 256 and up."""
    is_printable = np.array(
        [chr(byte).isprintable() and byte != SPACE for byte in range(256)]
    )
    return np.where(
        is_printable, np.arange(256), 255 + np.cumsum(~is_printable)
    ).astype("<u2")


class Encoder:
    """Caching encoder that produces the same ids as the ``tokenizers`` library, without adding special tokens.

    A byte-level BPE token never crosses the start of a space-prefixed word or the end of a word. For these
    tokenizers, text is split into *pieces* at those boundaries and deduplicated, so the library encodes each
    distinct piece only once.
    """

    def __init__(self, shared: Broadcast) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer_json, self._token_lengths = shared.value
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges_only = Tokenizer(self._tokenizer.model)
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._pieces = self._piece_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Null text produces no tokens."""
        rows = Ragged.of_bytes(texts)
        data = rows.values.tobytes()
        if self._token_lengths is None or any(token in data for token in self._added):
            return _encode_each(self._tokenizer, texts.fill_null("").to_pylist())
        byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (rows.values[:-1] == SPACE) & (
            byte_classes[1:] & _VISIBLE > 0
        )
        is_boundary[1:-1] |= (byte_classes[:-1] & _LETTER > 0) & (
            byte_classes[1:] & _OTHER_ASCII > 0
        )
        is_boundary[rows.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = Ragged(rows.values, boundaries).to_binary().dictionary_encode()
        ids = Ragged.of_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices), ID_TYPE
        )
        return Ragged(ids.values, ids.offsets[boundaries.searchsorted(rows.offsets)])

    def _look_up(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        indices = (
            pc.index_in(pieces, self._pieces)
            .fill_null(-1)
            .to_numpy(zero_copy_only=False, writable=True)
        )
        misses = np.flatnonzero(indices < 0)
        texts = pieces.take(misses).cast(pa.string())
        is_word = pc.match_substring_regex(texts, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        word_ids = self._encode_words(texts.filter(is_word))
        other_ids = _encode_each(self._tokenizer, texts.filter(~is_word).to_pylist())
        ids = pa.concat_arrays(
            [self._piece_ids, word_ids.to_binary(), other_ids.to_binary()]
        )
        misses = np.concatenate([misses[is_word], misses[~is_word]])
        indices[misses] = len(self._pieces) + np.arange(len(misses))
        if self._pieces.nbytes < _REMEMBERED_BYTES:
            self._pieces, self._piece_ids = (
                pa.concat_arrays([self._pieces, pieces.take(misses)]),
                ids,
            )
        return ids.take(indices)

    def _encode_words(self, words: pa.StringArray) -> Ragged:
        """Encode plain words in concatenated batches, then recover word boundaries from the token lengths.

        Plain words need no pre-tokenization, so they are passed directly to the BPE model.
        """
        rows = Ragged.of_bytes(words)
        bpe_text = _byte_characters()[rows.values].tobytes().decode("utf-16-le")
        batch_offsets = [*rows.offsets[:-1:_PIECES_PER_CALL].tolist(), len(bpe_text)]
        ids = _encode_each(
            self._merges_only,
            [bpe_text[start:end] for start, end in pairwise(batch_offsets)],
        ).values
        token_boundaries = np.append(0, np.cumsum(self._token_lengths[ids]))
        offsets = token_boundaries.searchsorted(rows.offsets)
        if not np.array_equal(
            token_boundaries.take(offsets, mode="clip"), rows.offsets
        ):
            return _encode_each(self._tokenizer, words.to_pylist())
        return Ragged(ids, offsets)


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> Ragged:
    ids, lengths = array("I"), []
    for batch in batched(texts, _PIECES_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            lengths.append(len(encoding))
    return Ragged.of_lengths(np.array(ids, ID_TYPE), np.array(lengths, np.int64))
