"""Group near-duplicate embeddings using product quantization (PQ).

Identical vectors are deduplicated into one *member*. Each member is encoded into one inverted list and
probes several. Lookup-table distances shortlist the members that may have a neighbor in a list, and only
those are shuffled with their full vectors for exact cosine reranking. Both list selection and shortlisting
use distance bounds, so the index affects runtime but never the results. Pairs exist only within a task,
which returns link counts and just enough edges to preserve connectivity. Results are joined back to the
input rows by fingerprint, without the vectors.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from starmart.llm.arrays import Ragged
from starmart.llm.linking import (
    TILE_KEYS,
    find_components,
    local_connected_components,
    map_tiles,
    probes_and_targets,
    tile_grid,
    with_component_ids,
)
from starmart.llm.quantizer import TOLERANCE, Quantizer, resize_vectors
from starmart.llm.sieve import split_by_bloom_filter
from starmart.llm.workspace import Workspace
from starmart.operators.joins import salted_join
from starmart.operators.salting import Salting
from starmart.storage.scratch import Staged, materialize, stage

# These two columns form a 128-bit fingerprint of the label and vector.
_VECTOR_KEY = ["vector_high", "vector_low"]
_CHUNK_ROWS = 1024
# Hash sampling returns a variable number of rows. Oversample by this many so even the smallest sample is non-empty.
_SPARE_ROWS = 64
# Query vectors are quantized to int8 for the shuffle.
_QUERY_SCALE = 127
# PQ codes are much smaller than vectors, so a tile holds this many times more of them.
_CODES_PER_VECTOR = 256


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    subspaces: int = 8,
    sample_rows: int = 20_000,
    tile_side: int = 1024,
) -> DataFrame:
    """Group near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Rows are linked
    if they have the same label and dimension and a cosine similarity of at least ``min_cosine``.
    ``component_id`` is the lowest id in the connected component, and that row is kept. A row has no links
    if its label is null, or its vector is null, zero, or has a null or non-finite element. Duplicate rows
    link to each other, and a null id is kept only if its component has no non-null id.

    The index is fitted on at most ``sample_rows`` distinct vectors, with at most one inverted list per eight samples.
    Each task compares about ``tile_side`` by ``tile_side`` vectors at a time.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    fingerprinted = _with_fingerprints(embeddings)
    radius = math.sqrt(2 - 2 * min_cosine)
    with Workspace(embeddings.sparkSession) as workspace:
        with stage(_distinct_vectors(fingerprinted), size=count("*")) as members:
            quantizer = _fit_quantizer(members, sample_rows, subspaces, radius)
            quantizer_bc = embeddings.sparkSession.sparkContext.broadcast(
                tuple(quantizer)
            )
            indexed = workspace.keep(_index_vectors(members.rows, quantizer_bc, radius))
        shortlisted = workspace.keep(
            _shortlist_postings(indexed, quantizer_bc, radius, tile_side)
        )
        candidates = workspace.keep(_with_vectors(shortlisted, indexed))
        tiles = tile_grid(candidates, "cell", tile_side, tile_side).withColumn(
            "width", size("embedding")
        )
        rerank = partial(_rerank, min_cosine, len(quantizer.centres))
        tile_keys = ["cell", "label", "width", *TILE_KEYS]
        edges = workspace.keep(
            map_tiles(tiles, tile_keys, rerank, ["member", "links", "other"])
        )

        counts = edges.groupBy("member").agg(F.sum("links").alias("links"))
        clustered = with_component_ids(
            indexed, workspace.keep(find_components(edges))
        ).join(counts, "member", "left")
        linked = clustered.filter("copies > 1 OR links > 0").select(
            *_VECTOR_KEY, "copies", "links", "component_id"
        )
        ids = fingerprinted.select("vec_id", *_VECTOR_KEY)
        joined = salted_join(
            ids, linked, _VECTOR_KEY, "left", Salting.measure(ids, _VECTOR_KEY[0])
        )
        n_links = zeroifnull(col("copies") - 1) + zeroifnull("links")
        component_id = coalesce("component_id", "vec_id")
        is_kept = component_id.eqNullSafe(col("vec_id"))
        return materialize(
            joined.select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def _with_fingerprints(embeddings: DataFrame) -> DataFrame:
    """Add fingerprint columns. ``xxhash64`` skips nulls, so the vector length and a null-label flag are hashed too."""
    hash_inputs = [
        col("label").isNull(),
        col("label"),
        size("embedding"),
        col("embedding"),
    ]
    fingerprint_cols = (
        xxhash64(lit(name), *hash_inputs).alias(name) for name in _VECTOR_KEY
    )
    return embeddings.select(
        col("vec_id").cast("long"), *fingerprint_cols, "label", "embedding"
    )


def _distinct_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate valid (label, vector) pairs and assign each a unique ``member`` id."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        df.filter(col("label").isNotNull() & is_finite & is_nonzero)
        .groupBy(*_VECTOR_KEY, "label", "embedding")
        .agg(F.min("vec_id").alias("least_id"), count("*").alias("copies"))
        .withColumn("member", monotonically_increasing_id())
    )


def _unit_vectors(column: pa.ListArray, dim: int) -> np.ndarray:
    """L2-normalize the vectors in double precision, then truncate or pad them to ``dim`` dimensions."""
    rows = Ragged.of_lists(column)
    normalized = np.empty((len(rows), dim))
    for length in np.unique(rows.lengths):
        mask = rows.lengths == length
        vectors = (
            rows.values[np.repeat(mask, rows.lengths)]
            .reshape(-1, length)
            .astype(np.float64)
        )
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        normalized[mask] = resize_vectors(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True), dim
        )
    return normalized


def _fit_quantizer(
    members: Staged, sample_rows: int, subspaces: int, radius: float
) -> Quantizer:
    num_members = members.metrics["size"]
    if not num_members:
        return Quantizer.fit(np.zeros((1, subspaces)), 1, subspaces, radius)
    is_sampled = pmod(_VECTOR_KEY[0], lit(num_members)) < sample_rows + _SPARE_ROWS
    sampled_df = members.rows.filter(is_sampled).orderBy(_VECTOR_KEY)
    sample = (
        sampled_df.limit(sample_rows)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    median_dim = int(np.median(sample.value_lengths()))
    num_lists = max(min(math.isqrt(num_members), len(sample) // 8), 1)
    return Quantizer.fit(
        _unit_vectors(sample, median_dim), num_lists, subspaces, radius
    )


def _index_vectors(members: DataFrame, shared: Broadcast, radius: float) -> DataFrame:
    @arrow_udf(
        "list long, code binary, error float, query binary, query_error float, probes array<int>"
    )
    def build_index_entries(vectors: pa.Array) -> pa.Array:
        quantizer, entries = Quantizer(*shared.value), []
        for start in range(0, len(vectors), _CHUNK_ROWS):
            normalized = _unit_vectors(
                vectors[start : start + _CHUNK_ROWS], quantizer.centres.shape[1]
            )
            list_ids, codes, errors = quantizer.encode(normalized)
            probes = quantizer.probes(normalized, list_ids, radius)
            queries = np.rint(normalized * _QUERY_SCALE).astype(np.int8)
            fields = {
                "list": list_ids,
                "code": Ragged.of_rows(codes).to_binary(),
                "error": errors.astype(np.float32),
                "query": Ragged.of_rows(queries).to_binary(),
                "query_error": np.linalg.norm(
                    normalized - queries / _QUERY_SCALE, axis=1
                ).astype(np.float32),
                "probes": Ragged.of_lengths(
                    probes.nonzero()[1].astype(np.int32), probes.sum(axis=1)
                ).to_lists(),
            }
            entries.append(pa.record_batch(fields).to_struct_array())
        return pa.concat_arrays(entries)

    return members.withColumn("entry", build_index_entries("embedding")).select(
        *members.columns, "entry.*"
    )


def _postings(indexed: DataFrame) -> DataFrame:
    """Build each member's postings: a target (PQ code) in its own list and a probe (int8 vector) per probed list."""
    members = indexed.withColumn("family", xxhash64("label", size("embedding")))
    targets = members.select(
        "member", "family", col("list").alias("searched"), "code", "error", lit(False)
    )
    probes = members.select(
        "member", "family", explode("probes"), "query", "query_error", lit(True)
    )
    postings = targets.union(probes).toDF(
        "member", "family", "searched", "code", "error", "is_probe"
    )
    return postings.withColumn("cell", xxhash64("family", "searched")).drop("family")


def _shortlist_postings(
    indexed: DataFrame, shared: Broadcast, radius: float, tile_side: int
) -> DataFrame:
    """Return the candidate postings that cannot be pruned by PQ distance bounds."""
    tiles = tile_grid(
        _postings(indexed), "cell", tile_side, tile_side * _CODES_PER_VECTOR
    )
    shortlist = partial(_shortlist_tile, shared, radius)
    candidates = map_tiles(
        tiles, ["cell", *TILE_KEYS], shortlist, ["member", "cell", "is_probe"]
    ).distinct()
    return candidates.withColumn("is_probe", col("is_probe") == 1)


def _with_vectors(postings: DataFrame, indexed: DataFrame) -> DataFrame:
    vectors, _ = split_by_bloom_filter(
        indexed.select("member", "copies", "label", "embedding", "list", "probes"),
        postings,
        "member",
    )
    return postings.join(vectors, "member")


def _shortlist_tile(
    shared: Broadcast, radius: float, tile: pa.RecordBatch
) -> np.ndarray:
    """Return the postings within ``radius`` of another member's, allowing for quantization error on both sides."""
    quantizer, (probes, targets) = Quantizer(*shared.value), probes_and_targets(tile)
    member_ids = tile["member"].to_numpy()
    errors = tile["error"].to_numpy()
    queries = Ragged.of_bytes(tile["code"].take(probes), "i1").values.reshape(
        -1, quantizer.centres.shape[1]
    )
    is_candidate = np.zeros(len(tile), bool)
    for chunk in np.split(targets, range(_CHUNK_ROWS, len(targets), _CHUNK_ROWS)):
        codes = Ragged.of_bytes(tile["code"].take(chunk)).values.reshape(
            -1, len(quantizer.codebooks)
        )
        distances = quantizer.distances(
            queries / _QUERY_SCALE, tile["searched"][0].as_py(), codes
        )
        within_radius = (
            distances - errors[probes, None] - errors[chunk] <= radius + TOLERANCE
        )
        within_radius &= member_ids[probes, None] != member_ids[chunk]
        is_candidate[probes] |= within_radius.any(axis=1)
        is_candidate[chunk] = within_radius.any(axis=0)
    return np.column_stack([member_ids, tile["cell"], tile["is_probe"]])[is_candidate]


def _rerank(min_cosine: float, lists: int, tile: pa.RecordBatch) -> np.ndarray:
    """Rerank a tile by exact cosine. Return each linked member, its link count and its component's lowest member id."""
    probes, targets = probes_and_targets(tile)
    normalized = _unit_vectors(tile["embedding"], tile["width"][0].as_py())
    is_link = normalized[probes] @ normalized[targets].T >= min_cosine
    left, right = np.nonzero(
        is_link & _owned_pair_mask(tile.take(probes), tile.take(targets), lists)
    )

    members, first_row, node_ids = np.unique(
        tile["member"], return_index=True, return_inverse=True
    )
    copies = tile["copies"].to_numpy()[first_row]
    left = node_ids[probes[left]]
    right = node_ids[targets[right]]
    link_counts = np.bincount(left, copies[right], len(members)) + np.bincount(
        right, copies[left], len(members)
    )
    component_ids = members[local_connected_components(len(members), left, right)]
    return np.column_stack([members, link_counts.astype(np.int64), component_ids])[
        link_counts > 0
    ]


def _owned_pair_mask(
    probes: pa.RecordBatch, targets: pa.RecordBatch, lists: int
) -> np.ndarray:
    """Return a mask that counts each pair once. If two members probe each other's lists, the lower id owns the pair."""
    target_probes = Ragged.of_lists(targets["probes"])
    is_probed = np.zeros((lists, len(targets)), bool)
    is_probed[target_probes.values, target_probes.row_numbers()] = True
    is_mutual = is_probed[probes["list"].to_numpy()]
    return ~is_mutual | (
        probes["member"].to_numpy()[:, None] < targets["member"].to_numpy()
    )
