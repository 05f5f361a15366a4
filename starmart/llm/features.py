"""Text feature counting and weight aggregation for feature tables too large for a single machine.

A feature is a 64-bit key, such as a word hash. Texts are processed in batches of tens of megabytes,
and only the distinct keys of each batch are shuffled. Even the most frequent word therefore produces
one row per batch, which avoids key skew.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, zeroifnull

from starmart.llm.arrays import Ragged, slice_batches
from starmart.llm.documents import select_id_and_text
from starmart.llm.workspace import Workspace
from starmart.storage.scratch import materialize

BATCH_BYTES = 32 << 20

Extractor = Callable[[pa.Array], Ragged]


@dataclass(frozen=True)
class Weighting:
    """A feature extractor and its weight lookup.

    ``extract`` returns the feature keys of each text. ``weigh`` maps a DataFrame of ``key`` to one of ``key``
    and ``weight``. Its result must be unique by key, but may omit requested keys or include extra ones.
    """

    extract: Extractor
    weigh: Callable[[DataFrame], DataFrame]


def count_features(docs: DataFrame, extract: Extractor) -> DataFrame:
    """Return the ``count`` of each feature ``key`` across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _rebatch(batches, BATCH_BYTES):
            counts = pa.concat_arrays(
                [pc.value_counts(extract(chunk["text"]).values) for chunk in chunks]
            )
            keys = counts.field("values").dictionary_encode()
            totals = np.bincount(keys.indices, counts.field("counts")).astype(np.int64)
            yield pa.record_batch({"key": keys.dictionary, "count": totals})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_weights(
    docs: DataFrame, weightings: Mapping[str, Weighting], batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Sum feature weights per document, returning ``doc_id`` and a struct column named after each weighting.

    Each struct holds the feature count (``features``), the number found in the weight table (``known``),
    and their total ``weight``.
    """
    extractors = {name: weighting.extract for name, weighting in weightings.items()}
    keys_ddl = "".join(f", {name} array<long>" for name in extractors)
    sums_ddl = "".join(
        f", {name} struct<features: long, known: long, weight: double>"
        for name in extractors
    )
    with Workspace(docs.sparkSession) as workspace:
        emit_lookups = partial(_emit_key_lookups, extractors, batch_bytes)
        lookups = select_id_and_text(docs).mapInArrow(
            emit_lookups, f"doc_id long, text string, part long, turn long{keys_ddl}"
        )
        staged = workspace.stage(lookups, parts=zeroifnull(F.max("part") + 1))
        batched = staged.rows.withColumn(
            "batch", (col("turn") * staged.metrics["parts"] + col("part")).cast("int")
        )
        batch_weights = []
        for name, weighting in weightings.items():
            lookup_keys = batched.select("batch", explode(name).alias("key"))
            weights = weighting.weigh(lookup_keys.select("key"))
            batch_weights.append(
                lookup_keys.join(weights, "key").select(
                    "batch", lit(name).alias("name"), "key", "weight"
                )
            )
        texts = batched.select("doc_id", "text", "batch")
        cogrouped = _group_by_batch(texts).cogroup(
            _group_by_batch(workspace.keep(reduce(DataFrame.union, batch_weights)))
        )
        totals = cogrouped.applyInArrow(
            lambda left, right: _sum_batch_weights(extractors, left, right),
            f"doc_id long{sums_ddl}",
        )
        return materialize(totals)


def _group_by_batch(df: DataFrame) -> GroupedData:
    """Group by batch, assigning batches to partitions round-robin. Hashing so few keys would cause skew."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, "batch").groupBy("batch")


def _rebatch(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[list[pa.RecordBatch]]:
    """Regroup record batches into lists of slices totalling about ``limit`` bytes each."""
    chunks, total_bytes = [], 0
    for chunk in slice_batches(batches, limit=max(limit >> 5, 1)):
        chunks.append(chunk)
        total_bytes += chunk.nbytes
        if total_bytes >= limit:
            yield chunks
            chunks, total_bytes = [], 0
    if chunks:
        yield chunks


def _emit_key_lookups(
    extractors: Mapping[str, Extractor], limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tag each batch with its partition ID and index, and distribute its distinct keys evenly across its rows."""
    for batch_index, chunks in enumerate(_rebatch(batches, limit)):
        table = pa.Table.from_batches(chunks)
        for name, value in (
            ("part", TaskContext.get().partitionId()),
            ("turn", batch_index),
        ):
            table = table.append_column(name, pa.repeat(value, len(table)))
        for name, extract in extractors.items():
            keys = pc.unique(
                pa.chunked_array(
                    [pc.unique(extract(chunk["text"]).values) for chunk in chunks]
                )
            ).to_numpy()
            table = table.append_column(
                name,
                Ragged(
                    keys, np.arange(len(table) + 1) * len(keys) // len(table)
                ).to_lists(),
            )
        yield from table.to_batches()


def _sum_batch_weights(
    extractors: Mapping[str, Extractor], docs: pa.Table, batch_weights: pa.Table
) -> pa.Table:
    columns = {"doc_id": docs["doc_id"]}
    for name, extract in extractors.items():
        lookup = batch_weights.filter(pc.equal(batch_weights["name"], name))
        keys = lookup["key"].combine_chunks()
        weights = np.append(lookup["weight"].to_numpy(), 0.0)
        sums = []
        for chunk in slice_batches(docs.to_batches()):
            features = extract(chunk["text"])
            key_indices = (
                pc.index_in(features.values, keys).fill_null(len(keys)).to_numpy()
            )
            fields = {
                "features": features.lengths,
                "known": features.sum_by_row(key_indices < len(keys), np.int64),
                "weight": features.sum_by_row(weights[key_indices]),
            }
            sums.append(pa.record_batch(fields).to_struct_array())
        columns[name] = pa.chunked_array(sums)
    return pa.table(columns)
