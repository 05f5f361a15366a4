"""Tests for tokenization, sequence packing and token files, using the tokenizers library as the reference."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, overlay
from tokenizers import Tokenizer

from starmart.llm import tokenization
from starmart.llm.packing import assemble_sequences, pack_documents
from starmart.llm.queries import VOCABULARY, packed_pieces, stored_token_ids
from starmart.llm.range_coder import (
    ID_LIMIT,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenization import Encoder, broadcast_tokenizer, tokenizer_file
from starmart.session import session_settings
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text

FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u1680",
    "\u2003",
    "\u3000",
    "\ufeff",
]
FRAGMENTS += [
    "'s",
    "'",
    "word",
    "Wörd",
    "é",
    "學",
    "🎓",
    "42",
    "!",
    "«",
    "<",
    "à",
    "мир",
    ".",
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file(VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary.removeprefix("file://"))
    return lambda text, end_id: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    unordered_rows = [
        (n * 7 % 60, generate_text(rng, rng.randint(0, 80))) for n in range(60)
    ]
    return [*unordered_rows, (60, generate_text(rng, 40_000)), *EDGE_CASE_DOCUMENTS]


def read_texts_by_id(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.mark.parametrize("name", [VOCABULARY, "word_bpe_49k.json"])
def test_encoder_cache_does_not_change_token_ids(spark, monkeypatch, name):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 3000)
    rng = random.Random(10)
    path = tokenizer_file(name)
    encoder = Encoder(broadcast_tokenizer(spark, path))
    tokenizer = Tokenizer.from_file(path.removeprefix("file://"))
    for batch_size, special_text in (
        (0, ""),
        (500, ""),
        (500, ""),
        (500, ""),
        (5, "a\n <|endoftext|>b"),
    ):
        texts = [
            None,
            special_text,
            *(
                "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 20)))
                for _ in range(batch_size)
            ),
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [row.tolist() for row in encoder.encode(pa.array(texts))] == expected


def test_packing_fills_sequences_and_round_trips_documents(
    spark, vocabulary, ids_of, rows
):
    segments_df = pack_documents(documents(spark, rows, 5), vocabulary, 48, end_id=0)
    sequences = (
        assemble_sequences(segments_df, 48, pad_id=7).orderBy("sequence_id").collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {48}
    restored = []
    for sequence in sequences:
        assert [b.offset for b in sequence.boundaries] == [
            0,
            *accumulate(b.length for b in sequence.boundaries),
        ][:-1]
        for segment in sequence.boundaries:
            prefix = restored.pop()[1] if segment.start else b""
            assert len(prefix) == 4 * segment.start
            restored.append(
                (
                    segment.doc_id,
                    prefix + sequence.ids[4 * segment.offset :][: 4 * segment.length],
                )
            )
    assert Counter(restored) == Counter(
        (doc_id, ids_of(text, 0).tobytes()) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("blank_documents", "ids"), [(3, [0, 0, 0, 7, 7, 7, 7, 7]), (4, [0, 0, 0, 0])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, blank_documents, ids
):
    segments_df = pack_documents(
        documents(spark, [(1, "")] * blank_documents), vocabulary, 8, end_id=0
    )
    assert_rows(
        assemble_sequences(segments_df, 8, pad_id=7).select("ids"),
        [(np.array(ids, "<u4").tobytes(),)],
    )


def test_packing_job_packs_each_token_exactly_once(spark, medium_dir, ids_of):
    ids_by_doc = {
        doc_id: ids_of(text, 0) for doc_id, text in read_texts_by_id(medium_dir).items()
    }
    packed_counts, global_offset = Counter(), 0
    for segment in (
        packed_pieces(spark, medium_dir).orderBy("sequence_id", "offset").collect()
    ):
        assert (segment.sequence_id, segment.offset) == divmod(global_offset, 1024)
        assert 0 < segment.length <= 1024 - segment.offset
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(ids_by_doc[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            ids_by_doc[segment.doc_id][segment.start :][: segment.length]
        )
        packed_counts[segment.doc_id] += segment.length
        global_offset += segment.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_token_files_round_trip_ids_in_order(spark, tmp_path, vocabulary, ids_of, rows):
    path = str(tmp_path / "tokens")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows), path, vocabulary, end_id=2, block_tokens=300
        )
    blocks_df = spark.read.parquet(path)
    assert blocks_df.count() > blocks_df.select("part").distinct().count() > 2

    actual = read_token_files(spark, path).orderBy("start").collect()
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(
        (doc_id, ids_of(text, 2).tobytes()) for doc_id, text in rows
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]

    # Intentionally corrupt a copy of the token files.
    blocks_df.withColumn("block", overlay("block", lit(b"oops"), 25)).write.parquet(
        str(tmp_path / "damaged")
    )
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()


def test_token_file_job_matches_reference_tokenizer(spark, medium_dir, ids_of):
    ids_by_doc = {
        doc_id: ids_of(text, 2)
        for doc_id, text in sorted(read_texts_by_id(medium_dir).items())
    }
    end_offsets = accumulate(map(len, ids_by_doc.values()))
    expected = [
        (doc_id, end - len(ids), len(ids), zlib.crc32(ids))
        for (doc_id, ids), end in zip(ids_by_doc.items(), end_offsets, strict=True)
    ]
    assert_rows(stored_token_ids(spark, medium_dir), expected)


def test_empty_input_returns_no_tokens(spark, tmp_path, vocabulary):
    assert_rows(pack_documents(documents(spark, []), vocabulary, 8, end_id=0), [])
    write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), vocabulary, end_id=2
    )
    assert_rows(read_token_files(spark, str(tmp_path / "tokens")), [])


@pytest.mark.parametrize("count", [0, 1, 255, 513, 300_001])
@pytest.mark.parametrize("alphabet", [1, 3, 50_257, ID_LIMIT])
def test_range_coder_round_trips_blocks(count, alphabet):
    rng = np.random.default_rng(count)
    for ids in (
        rng.integers(alphabet, size=count),
        rng.zipf(1.3, count) % alphabet,
        np.full(count, alphabet - 1),
    ):
        assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_block(np.resize(ids, 400_000))) / 400_000

    rng = np.random.default_rng(11)
    assert bits_per_id(rng.integers(64, size=400_000) * 700) < 6.6
    assert bits_per_id(rng.permutation(61)) < 1
    # Each ID has 30 possible successors, but an order-2 context determines the step to the next ID.
    assert (
        bits_per_id(
            np.concatenate([np.arange(61) * step % 61 for step in range(1, 31)])
        )
        < 1.5
    )


def test_decoder_detects_bit_flip_in_any_byte():
    block = encode_block(np.arange(20))
    for position in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:position] + bytes([block[position] ^ 1]) + block[position + 1 :]
            )
