"""Group near-duplicate documents with circulant MinHash (Li and Li, 2022).

An initial permutation is applied to a document's shingles, and circular shifts of a second one
produce its signature. Documents that match in an LSH band are candidates. Candidate pairs are never
materialized: each bucket is merged into the neighbourhood of its pivot (its lowest document id),
and one task clusters each neighbourhood's texts by exact Jaccard similarity.

A neighbourhood too large for one task is split into chunks, each clustered with the pivot. This
merges a large group of near duplicates in linear time. Documents left outside the largest component
that share enough shingles for a possible match are then compared with all other members in tiles
(pairs of chunks).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from spindlewatch.llm.components import connected_components
from spindlewatch.llm.frames import (
    Batches,
    annotate,
    checkpoint,
    checkpoint_with_total,
    map_batches,
    slice_batches,
)
from spindlewatch.llm.words import to_utf8_bytes
from spindlewatch.operators.joins import lookup_join, split_by_bitmap_filter

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_BATCH_SIZE = 1 << 10
# Target minimum and maximum number of documents per chunk, regardless of document length.
CHUNK_DOCUMENTS = (4, 2000)


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash LSH for matching texts with a Jaccard similarity of at least ``threshold``.

    Shingles are ``shingle_words`` words long. The band count is chosen so that a pair exactly at
    the threshold has a false negative rate of about ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_rate: float = 1e-7
    universe_bits: int = 20
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.shingle_words > 0):
            raise ValueError(
                "the threshold must lie in (0, 1] and shingles need a word"
            )

    @property
    def n_bands(self) -> int:
        band_miss_rate = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return both permutations, with the second extended cyclically to cover all shifts."""
        rng = np.random.default_rng(self.seed)
        size = 1 << self.universe_bits
        initial_perm, circulant_perm = (
            rng.permutation(size).astype(np.int32) for _ in range(2)
        )
        return initial_perm, np.resize(
            circulant_perm, size + self.n_bands * self.band_rows - 1
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[k:] for k in range(min(self.shingle_words, len(words)))))
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes."""
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        if not len(words):
            return words
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for k in range(width):
            hashes = (hashes + words[k : k + len(hashes)]) * HASH_MULTIPLIER
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(
        self, hashes: np.ndarray, initial_perm: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        """Compute the signature; ``shifts[i]`` holds ``i`` mapped by every shifted permutation."""
        indices = initial_perm[hashes >> np.uint64(64 - self.universe_bits)]
        minima = np.full(shifts.shape[1], len(initial_perm), np.int32)
        for start in range(0, len(indices), SHINGLE_BATCH_SIZE):
            minima = np.minimum(
                minima, shifts[indices[start : start + SHINGLE_BATCH_SIZE]].min(axis=0)
            )
        return minima

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each signature and band."""
        bands = signatures.astype(np.uint64).reshape(
            len(signatures), self.n_bands, self.band_rows
        )
        keys = np.arange(self.n_bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = keys * HASH_MULTIPLIER + bands[:, :, row]
        return keys.view(np.int64)


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: CirculantMinHash = CirculantMinHash(),
    chunk_shingles: int = 300_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each connected component is labelled with its lowest id, and only that document is kept. Text is
    ASCII-lowercased and split on whitespace; a text shorter than a shingle counts as one shingle.
    ``chunk_shingles`` limits the work per task and does not affect the result.

    Null texts and texts without words never match. Neither do rows with a null ``doc_id``, which
    are kept with a null component. Rows with the same id share their matches and ``kept`` flag.
    Text length is unlimited, an empty input produces an empty result, and other columns are ignored.
    """
    sketches = checkpoint(_compute_sketches(docs, minhash))
    valid_sketches = sketches.where(isnotnull("doc_id") & (col("n_shingles") > 0))
    distinct_sets = checkpoint(
        valid_sketches.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
        )
    )
    duplicate_edges = lookup_join(
        valid_sketches.select("digest", col("doc_id").alias("node")),
        distinct_sets.select("digest", col("doc_id").alias("parent")),
        "digest",
        xxhash64("node"),
    ).select("node", "parent")

    search = _ComponentSearch(docs.select("doc_id", "text"), minhash, chunk_shingles)
    labelled = _with_component(
        sketches, search.components(distinct_sets, duplicate_edges)
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return labelled.select("doc_id", "n_shingles", "component_id", is_canonical)


def drop_near_duplicates(
    docs: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, with all columns and one per id."""
    duplicate_ids = checkpoint(
        find_near_duplicate_groups(docs, minhash)
        .groupBy("doc_id", "kept")
        .count()
        .where(isnotnull("doc_id") & (~col("kept") | (col("count") > 1)))
    )
    candidates, unmatched = split_by_bitmap_filter(
        docs.select("doc_id", struct("*").alias("row")), duplicate_ids, "doc_id"
    )
    canonical = candidates.join(
        duplicate_ids.where(~col("kept")), "doc_id", "left_anti"
    )
    deduped = canonical.groupBy("doc_id").agg(
        min_by("row", xxhash64("row.text")).alias("row")
    )
    docs_with_id = (
        unmatched.unionByName(deduped).where(isnotnull("doc_id")).select("row.*")
    )
    return docs_with_id.union(docs.where(isnull("doc_id")))


def _compute_sketches(docs: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    broadcast_perms = docs.sparkSession.sparkContext.broadcast(minhash.permutations())

    def sketch_batch(texts: pa.Array) -> tuple:
        initial_perm, circulant_perm = broadcast_perms.value
        shifts = sliding_window_view(
            circulant_perm, minhash.n_bands * minhash.band_rows
        )
        hash_sets = [minhash.shingle_hashes(text) for text in to_utf8_bytes(texts)]
        buckets = minhash.buckets(
            np.array([minhash.signature(s, initial_perm, shifts) for s in hash_sets])
        )
        return [*map(len, hash_sets)], [*map(xxh3_128_digest, hash_sets)], list(buckets)

    return annotate(
        docs,
        sketch_batch,
        "n_shingles long, digest binary, buckets array<long>",
        ["doc_id"],
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("parent", "doc_id")).drop(
        "parent"
    )


def _join_on_pivot(members: DataFrame, pivot_stats: DataFrame) -> DataFrame:
    return lookup_join(members, pivot_stats, "pivot", xxhash64("doc_id"))


def _chunk_index(n_chunks: Column) -> Column:
    return pmod(xxhash64("pivot", "doc_id"), n_chunks)


@dataclass(frozen=True)
class _ComponentSearch:
    """Builds connected components from LSH candidates verified by exact Jaccard similarity."""

    texts: DataFrame
    minhash: CirculantMinHash
    chunk_shingles: int

    def components(self, sketches: DataFrame, known_edges: DataFrame) -> DataFrame:
        members = checkpoint(self._neighbourhoods(sketches))
        chunk_counts = members.groupBy("pivot").agg(
            self._n_chunks(F.sum("load")).alias("n_chunks")
        )
        chunk_counts, max_chunks = checkpoint_with_total(
            chunk_counts, F.max("n_chunks")
        )
        n_chunks = col("n_chunks")
        chunks = when(col("doc_id") == col("pivot"), sequence(lit(0), n_chunks - 1))
        assignments = (
            _join_on_pivot(members, chunk_counts)
            .withColumn(
                "chunk", explode(chunks.otherwise(array(_chunk_index(n_chunks))))
            )
            .withColumns(
                {"tile": xxhash64("pivot", "chunk"), "component_id": col("doc_id")}
            )
        )
        components = connected_components(
            known_edges.union(self._verified_links(assignments, members))
        )
        if max_chunks <= 1:
            return components

        oversized = _join_on_pivot(members, chunk_counts.where(n_chunks > 1)).where(
            "doc_id != pivot"
        )
        unresolved, n_unresolved = self._divided(_with_component(oversized, components))
        if n_unresolved:
            unresolved, n_unresolved = self._divided(self._linkable(unresolved))
        if not n_unresolved:
            return components
        return connected_components(
            components.union(
                self._verified_links(_assign_tiles(unresolved), unresolved)
            )
        )

    def _neighbourhoods(self, sketches: DataFrame) -> DataFrame:
        """Map each ``pivot`` to all documents, itself included, in the buckets it represents."""
        max_load, min_load = (
            max(self.chunk_shingles // count, 1) for count in CHUNK_DOCUMENTS
        )
        load = least(greatest("n_shingles", lit(min_load)), lit(max_load)).alias("load")
        doc_buckets = sketches.select(
            "doc_id", load, explode("buckets").alias("bucket")
        )
        pivots = checkpoint(
            doc_buckets.groupBy("bucket")
            .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n"))
            .where(col("n") > 1)
        )
        candidates, _ = split_by_bitmap_filter(doc_buckets, pivots, "bucket")
        members = lookup_join(candidates, pivots, "bucket", xxhash64("doc_id"))
        return members.groupBy("pivot", "doc_id").agg(F.max("load").alias("load"))

    def _n_chunks(self, load: Column) -> Column:
        return ceil(load / self.chunk_shingles)

    def _divided(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Return the members of neighbourhoods spanning multiple components, and their row count.

        Each row gets its neighbourhood's largest component (``core``) and the chunk counts for that
        component (``n_core``) and for the remaining members (``n_stray``).
        """
        members = checkpoint(members.select("pivot", "doc_id", "load", "component_id"))
        component_loads = members.groupBy("pivot", "component_id").agg(
            F.sum("load").alias("load")
        )
        pivot_stats = component_loads.groupBy("pivot").agg(
            F.max(struct("load", "component_id")).component_id.alias("core"),
            self._n_chunks(F.max("load")).alias("n_core"),
            self._n_chunks(F.sum("load") - F.max("load")).alias("n_stray"),
        )
        return checkpoint_with_total(
            _join_on_pivot(members, pivot_stats.where("n_stray > 0")), F.count("*")
        )

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Keep the members that share enough shingles with other components for a possible match.

        This prunes, in linear time, large candidate groups that only have a passage in common.
        """
        minhash = self.minhash
        hashed = annotate(
            self._with_texts(
                members.select("doc_id", "component_id").distinct(), members
            ),
            lambda texts: [
                [
                    minhash.shingle_hashes(text).view(np.int64)
                    for text in to_utf8_bytes(texts)
                ]
            ],
            "shingles array<long>",
            ["doc_id", "component_id"],
        )
        doc_shingles = checkpoint(hashed).select(
            "doc_id",
            "component_id",
            F.size("shingles").alias("size"),
            explode("shingles"),
        )
        spans_components = (F.min("component_id") != F.max("component_id")).alias(
            "crosses"
        )
        shared_shingles = checkpoint(
            doc_shingles.groupBy("col").agg(spans_components).where("crosses")
        )
        candidates = (
            lookup_join(
                doc_shingles, shared_shingles, "col", xxhash64("doc_id"), "left_semi"
            )
            .groupBy("doc_id", "size")
            .count()
            .where(col("count") >= floor(col("size") * minhash.threshold))
        )
        return members.join(candidates, "doc_id", "left_semi")

    def _with_texts(self, df: DataFrame, filter_ids: DataFrame) -> DataFrame:
        candidate_texts, _ = split_by_bitmap_filter(self.texts, filter_ids, "doc_id")
        return candidate_texts.distinct().join(df, "doc_id")

    def _verified_links(
        self, assignments: DataFrame, filter_ids: DataFrame
    ) -> DataFrame:
        """Return edges that span the exact Jaccard clusters within each ``tile``."""
        minhash = self.minhash

        def cluster_tiles(batches: Batches) -> Iterator[np.ndarray]:
            rows = (
                row
                for batch in slice_batches(batches)
                for row in zip(
                    *(ids.to_pylist() for ids in batch.columns[:3]),
                    to_utf8_bytes(batch["text"]),
                )
            )
            edges = []
            for _, tile in groupby(rows, itemgetter(0)):
                _, *columns = zip(*tile)
                edges.extend(_cluster_documents(*columns, minhash))
            yield np.array(edges, np.int64).reshape(-1, 2).T

        tile_docs = self._with_texts(assignments, filter_ids).select(
            "tile", "doc_id", "component_id", "text"
        )
        partitioned = tile_docs.repartition("tile").sortWithinPartitions("tile")
        return map_batches(partitioned, cluster_tiles, "node long, parent long")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles that pair each non-core chunk with every chunk, skipping core pairs."""
    is_non_core = col("component_id") != col("core")
    n_non_core = col("n_stray")
    n_core = col("n_core")
    chunk = when(is_non_core, _chunk_index(n_non_core)).otherwise(
        n_non_core + _chunk_index(n_core)
    )
    paired_chunks = sequence(
        lit(0), when(is_non_core, n_non_core + n_core).otherwise(n_non_core) - 1
    )
    tile = xxhash64("pivot", least(chunk, "partner"), greatest(chunk, "partner"))
    return members.withColumn("partner", explode(paired_chunks)).withColumn(
        "tile", tile
    )


def _cluster_documents(
    ids: Sequence[int],
    labels: Sequence[int],
    texts: Sequence[bytes],
    minhash: CirculantMinHash,
) -> Iterator[tuple[int, int]]:
    """Yield an edge from each document to the lowest id in its cluster.

    Documents with equal ``labels`` are already connected. Shingles that occur in multiple texts are
    encoded as bitsets, so the size of an intersection is a popcount.
    """
    shingle_ids: dict[tuple, int] = {}
    shingle_sets = [
        np.array(
            [
                shingle_ids.setdefault(s, len(shingle_ids))
                for s in minhash.shingles(text)
            ],
            np.int64,
        )
        for text in texts
    ]
    is_shared = np.bincount(np.concatenate(shingle_sets)) > 1
    bit_index = np.cumsum(is_shared) - 1
    n_bits = np.count_nonzero(is_shared)
    sizes, bitsets = [*map(len, shingle_sets)], []
    for shingles in shingle_sets:
        flags = np.zeros(n_bits, np.bool_)
        flags[bit_index[shingles[is_shared[shingles]]]] = True
        bitsets.append(int.from_bytes(np.packbits(flags)))
    num, denom = Fraction(str(minhash.threshold)).as_integer_ratio()

    def is_match(a: int, b: int) -> bool:
        overlap = (bitsets[a] & bitsets[b]).bit_count()
        return labels[a] == labels[b] or 0 < denom * overlap >= num * (
            sizes[a] + sizes[b] - overlap
        )

    unvisited = set(range(len(ids)))
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            matches = [other for other in unvisited if is_match(member, other)]
            unvisited.difference_update(matches)
            cluster.extend(matches)
        min_id = min(ids[member] for member in cluster)
        yield from (
            (ids[member], min_id) for member in cluster if ids[member] != min_id
        )
