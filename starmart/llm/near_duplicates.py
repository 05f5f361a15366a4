"""Near-duplicate document detection with b-bit MinHash and LSH.

Documents with identical shingle sets are collapsed into one *member*. Members that share an LSH bucket
are candidates. Their packed signatures are compared by popcount, and texts are fetched for exact
verification only for the pairs that pass this filter. Pairs exist only inside a task, which returns just
enough edges to connect them.

A large cluster of near duplicates would need quadratic work per bucket, so there are two passes. The
first compares each member with a bounded number of likely matches, which connects nearly every cluster.
The second is exhaustive, but skips pairs that are already in the same connected component.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starmart.llm.arrays import Ragged, mix64, slice_batches
from starmart.llm.documents import (
    document_key,
    select_id_and_text,
    join_findings,
    join_texts,
)
from starmart.llm.linking import (
    TILE_KEYS,
    find_components,
    map_tiles,
    probes_and_targets,
    tile_grid,
    with_component_ids,
    with_group_totals,
)
from starmart.llm.minhash import MinHash
from starmart.llm.workspace import Workspace
from starmart.operators.joins import join_small_right, salted_join
from starmart.operators.salting import Salting
from starmart.storage.scratch import materialize

DEFAULT_MINHASH = MinHash()
# These two columns form a 128-bit fingerprint of a shingle set.
_SET_KEY = ["set_high", "set_low"]
_SKETCH_SCHEMA = "doc_id long, key string, n_shingles long, set_high long, set_low long, signature binary, buckets array<long>"
# A document takes one slot in a block per this many shingles, rounded up.
_SHINGLES_PER_PLACE = 4096
# Signatures are far smaller than texts, so a signature tile holds this many blocks.
_BLOCKS_PER_TILE = 8
# Above this many candidates per block pair, a tile emits block keys instead of member ids,
# because every band would repeat the same list of members.
_MAX_INDIVIDUAL_CANDIDATES = 8


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH, block_size: int = 128
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``key``.

    ``component_id`` is the minimum id in the connected component, and that document is the one kept. Null
    or blank text has no shingles and no edges. Each row is evaluated on its own text, so duplicate rows get
    identical results, and a null id is kept only if its group has no other id. Other columns are ignored.

    ``block_size`` is roughly how many texts per side a task compares at once; it doesn't affect the result.
    """
    with Workspace(docs.sparkSession) as workspace:
        keyed_docs = select_id_and_text(docs).withColumn("key", document_key())
        sketches = workspace.keep(
            keyed_docs.mapInArrow(partial(_sketch, minhash), _SKETCH_SCHEMA)
        )
        members = workspace.keep(_distinct_sets(sketches))
        components = _CandidateSearch(
            workspace, keyed_docs, members, minhash, block_size
        ).components()
        labels = with_component_ids(members, components).select(
            *_SET_KEY, "component_id"
        )
        documents = sketches.drop("signature", "buckets")
        labeled = salted_join(
            documents, labels, _SET_KEY, "left", Salting.measure(documents, _SET_KEY[0])
        )
        component_id = coalesce("component_id", "doc_id")
        is_kept = component_id.eqNullSafe(col("doc_id"))
        return materialize(
            labeled.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept"),
                "key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Keep each group's lowest-id document with all its columns, deduplicating rows with the same id and text."""
    key_counts = near_duplicate_groups(docs, minhash).groupBy("key", "kept").count()
    duplicate_keys = key_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    flagged = join_findings(docs, document_key(), materialize(duplicate_keys))
    deduplicated = flagged.filter("kept").dropDuplicates(["key"])
    return (
        flagged.filter(col("kept").isNull())
        .unionByName(deduplicated)
        .select("document.*")
    )


def _sketch(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = minhash.shingle_sets(batch["text"])
        min_hashes = minhash.minima(sets)
        is_empty = sets.lengths == 0
        high, low = (
            sets.sum_by_row(hashes, np.uint64)
            for hashes in (sets.values, mix64(sets.values))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "n_shingles": sets.lengths,
                "set_high": pa.array(high.view(np.int64), mask=is_empty),
                "set_low": pa.array(low.view(np.int64), mask=is_empty),
                "signature": Ragged.of_rows(minhash.signatures(min_hashes)).to_binary(),
                "buckets": Ragged.of_rows(minhash.band_keys(min_hashes)).to_lists(),
            }
        )


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a ``member`` id and the key of a representative document."""
    sketch = F.min(struct("key", "n_shingles", "signature", "buckets")).alias("sketch")
    sets = (
        sketches.filter("n_shingles > 0")
        .groupBy(_SET_KEY)
        .agg(F.min("doc_id").alias("least_id"), sketch)
    )
    return sets.select(
        monotonically_increasing_id().alias("member"), *_SET_KEY, "least_id", "sketch.*"
    )


class _CandidateSearch:
    """Two-pass similarity search over the members that share LSH buckets."""

    def __init__(
        self,
        work: Workspace,
        docs: DataFrame,
        members: DataFrame,
        minhash: MinHash,
        block_size: int,
    ) -> None:
        self.work = work
        self.texts = docs.select("key", "text")
        self.members = members
        self.minhash = minhash
        self.block_size = block_size

    def components(self) -> DataFrame:
        candidates = self._candidates()
        families = self._families(candidates)
        initial_edges = self._confirmed(self._suspects_within_families(families))
        components = self.work.keep(find_components(initial_edges))
        new_edges = self.work.stage(
            self._confirmed(
                self._suspects_across_components(candidates, families, components)
            ),
            links=count("*"),
        )
        if not new_edges.metrics["links"]:
            return components
        return self.work.keep(
            find_components(
                new_edges.rows.union(components.select("member", "component"))
            )
        )

    def _candidates(self) -> DataFrame:
        """Return the members of multi-member buckets, with each bucket's minimum member id as ``anchor``."""
        bucket_members = self.members.select(
            explode("buckets").alias("bucket"), "member"
        )
        buckets = bucket_members.groupBy("bucket").agg(
            F.min("member").alias("anchor"), count("*").alias("size")
        )
        shared_buckets = self.work.keep(buckets.filter("size > 1").drop("size"))
        return self.work.keep(
            join_small_right(bucket_members, shared_buckets, "bucket", "inner")
        )

    def _families(self, candidates: DataFrame) -> DataFrame:
        """Assign each candidate its minimum anchor as the blocking key ``family``.

        An anchor whose own primary family is different is also added to the one it anchors, with ``is_home`` false.
        """
        primary = (
            candidates.groupBy("member")
            .agg(F.min("anchor").alias("family"))
            .withColumn("is_home", lit(True))
        )
        anchors = primary.select(
            col("family").alias("member"), "family", lit(False).alias("is_home")
        )
        assignments = (
            primary.union(anchors)
            .groupBy("member", "family")
            .agg(F.max("is_home").alias("is_home"))
        )
        return self.work.keep(
            assignments.join(
                self.members.select("member", "n_shingles", "signature"), "member"
            )
        )

    def _with_block_counts(self, families: DataFrame) -> DataFrame:
        n_blocks = ceil(
            F.sum(ceil(col("n_shingles") / _SHINGLES_PER_PLACE)) / self.block_size
        )
        return with_group_totals(families, "family", blocks=n_blocks)

    def _suspects_within_families(self, families: DataFrame) -> DataFrame:
        """Find likely matches within each family by comparing signatures.

        A large family is hash-partitioned into blocks twice, so that each partitioning connects the other's blocks.
        """
        seeds = explode(sequence(lit(0), (col("blocks") > 1).cast("int")))
        partitioned = self._with_block_counts(families).withColumn("deal", seeds)
        partitioned = partitioned.select(
            _block_key(col("deal")).alias("block"), "member", "signature"
        )
        candidates = map_tiles(
            partitioned,
            ["block"],
            partial(_screen_block, self.minhash),
            ["hearing", "member"],
        )
        return candidates.withColumn("component", col("member"))

    def _suspects_across_components(
        self, candidates: DataFrame, families: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """In each bucket, compare the signatures of members outside the largest component against all members.

        A large component gets dedicated blocks. The few members that the first pass missed then share a
        block, so the component's texts are shuffled only once to be compared with all of them.
        """
        component_family = when(
            col("component_size") >= self.block_size, -1 - col("component")
        )
        labeled = families.filter("is_home").join(labels, "member", "left")
        labeled = labeled.withColumns(
            {
                "family": coalesce(component_family, "family"),
                "component": coalesce("component", "member"),
            }
        )
        labeled = self._with_block_counts(self.work.keep(labeled)).withColumn(
            "block", _block_key(lit(0))
        )
        labeled = labeled.select("member", "component", "block", "signature")
        bucket_members = self.work.keep(
            candidates.drop("anchor").join(labeled, "member")
        )
        largest = max_by("component", struct("count", "component")).alias("largest")
        component_sizes = bucket_members.groupBy("bucket", "component").count()
        buckets = component_sizes.groupBy("bucket").agg(
            largest, count("*").alias("parts")
        )
        unresolved_buckets = self.work.keep(buckets.filter("parts > 1").drop("parts"))
        unresolved = join_small_right(
            bucket_members, unresolved_buckets, "bucket", "inner"
        )
        probes = unresolved.filter(col("component") != col("largest")).withColumn(
            "is_probe", lit(True)
        )
        both_sides = self.work.keep(
            probes.union(unresolved.withColumn("is_probe", lit(False))).drop("largest")
        )
        tile_size = self.block_size * _BLOCKS_PER_TILE
        tiles = tile_grid(both_sides, "bucket", tile_size, tile_size)
        matches = map_tiles(
            tiles,
            ["bucket", *TILE_KEYS],
            partial(_screen_tile, self.minhash),
            ["hearing", "called"],
        )
        member_lookup = labeled.withColumn("called", explode(array("member", "block")))
        return (
            matches.distinct()
            .join(member_lookup, "called")
            .select("hearing", "member", "component")
            .distinct()
        )

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        """Return edges between the components of candidates whose full shingle sets are similar.

        The ``hearing`` column identifies a verification batch: the texts that one task compares.
        """
        enriched = self.work.keep(
            candidates.join(self.members.select("member", "key", "signature"), "member")
        )
        with_texts = join_texts(enriched, self.texts).select(
            "hearing", "component", "signature", "text"
        )
        return map_tiles(
            with_texts,
            ["hearing"],
            partial(_verify_candidates, self.minhash),
            ["member", "other"],
        )


def _block_key(seed: Column) -> Column:
    return xxhash64("family", seed, pmod(xxhash64("member", seed), col("blocks")))


def _signatures(batch: pa.RecordBatch) -> np.ndarray:
    return Ragged.of_bytes(batch["signature"], "u8").values.reshape(len(batch), -1)


def _screen_block(minhash: MinHash, block: pa.RecordBatch) -> np.ndarray:
    """Return (block key, member id) for each member whose signature is similar to another in the block."""
    signatures = _signatures(block)
    has_match = minhash.may_be_similar(signatures, signatures).sum(axis=1) > 1
    return np.column_stack([block["block"], block["member"]])[has_match]


def _screen_tile(minhash: MinHash, tile: pa.RecordBatch) -> np.ndarray:
    """Assign both members of each likely match to their block pair's verification batch, by member id or block key."""
    (probes, targets), signatures = probes_and_targets(tile), _signatures(tile)
    member, component, block = (
        tile[name].to_numpy() for name in ("member", "component", "block")
    )
    is_candidate = minhash.may_be_similar(signatures[probes], signatures[targets])
    left, right = np.nonzero(
        is_candidate & (component[probes, None] != component[targets])
    )
    left, right = probes[left], targets[right]
    blocks, block_index = np.unique(block, return_inverse=True)
    matches_block = np.zeros((len(tile), len(blocks)), bool)
    matches_block[left, block_index[right]] = matches_block[
        right, block_index[left]
    ] = True
    row_index, other_block_index = np.nonzero(matches_block)
    batch_key = block[row_index] + blocks[other_block_index]
    _, batch_index, batch_sizes = np.unique(
        batch_key, return_inverse=True, return_counts=True
    )
    join_key = np.where(
        batch_sizes[batch_index] > _MAX_INDIVIDUAL_CANDIDATES,
        block[row_index],
        member[row_index],
    )
    return np.unique(np.column_stack([batch_key, join_key]), axis=0)


def _verify_candidates(minhash: MinHash, hearing: pa.RecordBatch) -> np.ndarray:
    """Verify candidate pairs on their full shingle sets, skipping pairs that are already connected."""
    sets = [
        shingles
        for chunk in slice_batches([hearing])
        for shingles in minhash.shingle_sets(chunk["text"])
    ]
    signatures = _signatures(hearing)
    candidate_pairs = np.triu(minhash.may_be_similar(signatures, signatures), 1)
    component = hearing["component"].to_numpy()
    merged = component.copy()
    for i, is_candidate in enumerate(candidate_pairs):
        for j in np.flatnonzero(is_candidate & (merged != merged[i])):
            low, high = sorted((merged[i], merged[j]))
            if low != high and minhash.is_similar(sets[i], sets[j]):
                merged[merged == high] = low
    return np.column_stack([component, merged])[component != merged]
