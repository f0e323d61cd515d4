"""Detect near-duplicate documents using a multi-index Hamming join over b-bit MinHash signatures.

A signature is ``chunks`` chunks of five 12-bit MinHash values (Li and König 2010). By the pigeonhole principle, two
signatures that differ in fewer than ``2 * chunks`` values have a chunk that differs in at most one (Norouzi et al.
2012). Each chunk is therefore indexed five times, once per possible mismatch position, so every pair within the
Hamming radius shares a bucket. Candidates are then verified against their full shingle sets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import (
    value_counts_per_list,
    list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    reduce_lists,
    struct_array,
)
from scoreloom.llm.components import connected_components
from scoreloom.llm.linking import LinkPredicate, find_spanning_edges
from scoreloom.llm.texts import (
    Words,
    select_id_and_text,
    map_texts,
    not_blank,
    hash_shingles,
    sanitize_text,
)
from scoreloom.operators.lookup import broadcast_if_small
from scoreloom.runtime.workspace import (
    Stage,
    materialize,
    staging,
    get_target_partition_count,
)

BITS_PER_VALUE = 12
VALUES_PER_CHUNK = 5
_VALUE_MASK = (1 << BITS_PER_VALUE) - 1
_SHIFTS = np.arange(VALUES_PER_CHUNK) * BITS_PER_VALUE
_SIGNATURES_PER_TASK = 20_000
_SIGNATURE_SCHEMA = "struct<n_shingles: bigint, set_key: struct<a: bigint, b: bigint>, signature: array<bigint>>"


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search settings for near-duplicate detection.

    Texts are ASCII-lowercased and split on ASCII whitespace. Two documents are linked if the Jaccard similarity of
    their sets of ``shingle_words``-word shingles is at least ``min_percent`` percent. With the defaults, a pair at
    exactly 75% differs in 37 of 150 values on average and exceeds the radius of 59 with probability 1 in 25,000;
    at 80% this drops to 1 in 60 million. A task compares at most two blocks of ``block_bytes`` at a time.
    """

    shingle_words: int = 5
    min_percent: int = 75
    chunks: int = 30
    block_bytes: int = 256 << 10

    def __post_init__(self) -> None:
        if not 70 <= self.min_percent <= 100:
            raise ValueError(
                "the search radius covers similarities from 70 to 100 percent"
            )

    @property
    def radius(self) -> int:
        return 2 * self.chunks - 1

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
        words = Words.of(pc.ascii_lower(texts), not_blank)
        hashes, _, offsets = value_counts_per_list(
            *hash_shingles(words.hashes(), words.offsets, self.shingle_words)
        )
        return hashes, offsets

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of b-bit MinHash values per shingle set by rehashing the minimum under each permutation."""
        seeds = (
            mix64(np.arange(1, self.chunks * VALUES_PER_CHUNK + 1, dtype=np.uint64))
            .view(np.uint32)
            .reshape(-1, 2)
        )
        values = hashes.astype(np.uint32)
        permuted, minima = np.empty_like(values), []
        for xor_mask, multiplier in seeds:
            np.bitwise_xor(values, xor_mask, out=permuted)
            permuted *= multiplier | 1
            minima.append(reduce_lists(permuted, offsets, np.minimum))
        return (mix64(np.column_stack(minima).astype(np.uint64)) & _VALUE_MASK).astype(
            np.uint16
        )

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle set size, 128-bit set fingerprint and signature, packed as one integer per chunk."""
        hashes, offsets = self.shingle_sets(texts)
        chunks = (
            self.signatures(hashes, offsets)
            .reshape(-1, VALUES_PER_CHUNK)
            .astype(np.int64)
            << _SHIFTS
        ).sum(axis=1)
        a, b = (
            reduce_lists(part, offsets).view(np.int64)
            for part in (hashes, mix64(hashes))
        )
        signature = list_array(chunks, np.arange(len(offsets)) * self.chunks)
        return struct_array(
            n_shingles=np.diff(offsets),
            set_key=struct_array(a=a, b=b),
            signature=signature,
        )

    def _within_radius(self, signatures: np.ndarray) -> LinkPredicate:
        return (
            lambda row, others: (signatures[others] != signatures[row]).sum(
                axis=1, dtype=np.int16
            )
            <= self.radius
        )

    def close_signatures(self, batch: pa.RecordBatch) -> LinkPredicate:
        chunks = batch["signature"].flatten().to_numpy()
        return self._within_radius(
            (chunks[:, None] >> _SHIFTS & _VALUE_MASK)
            .astype(np.uint16)
            .reshape(len(batch), -1)
        )

    def similar_texts(self, batch: pa.RecordBatch) -> LinkPredicate:
        hashes, offsets = self.shingle_sets(batch["text"])
        is_within_radius = self._within_radius(self.signatures(hashes, offsets))
        sizes = np.diff(offsets)

        def is_similar(row: int, others: np.ndarray) -> np.ndarray:
            mask = is_within_radius(row, others) & (sizes[others] > 0)
            row_hashes = hashes[offsets[row] : offsets[row + 1]]
            candidates = others[mask]
            candidate_hashes = hashes[
                concat_ranges(offsets[candidates], sizes[candidates])
            ]
            is_shared = pc.is_in(candidate_hashes, pa.array(row_hashes)).to_numpy(
                zero_copy_only=False
            )
            overlap = reduce_lists(is_shared, counts_to_offsets(sizes[candidates]))
            mask[mask] = 100 * overlap >= self.min_percent * (
                len(row_hashes) + sizes[candidates] - overlap
            )
            return mask

        return is_similar


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    A text shorter than a shingle counts as one shingle. Null and blank texts are never linked. Rows with a null id
    are excluded from matching and kept, with a null component. Rows that share an id are treated as one document,
    linked through any of their texts, and each gets a result row. Texts are never truncated, the threshold is
    inclusive, other columns are ignored, and empty input gives empty output.
    """
    docs = select_id_and_text(docs)
    with staging(docs.sparkSession) as stage:
        doc_signatures = docs.select(
            F.col("doc_id").alias("id"),
            F.octet_length("text").cast("bigint").alias("bytes"),
            map_texts(minhash.sign, _SIGNATURE_SCHEMA, "text").alias("signed"),
        )
        doc_signatures = stage(doc_signatures.select("id", "bytes", "signed.*"))

        # Link documents with identical shingle sets to the smallest id, so only that representative is searched.
        linkable = doc_signatures.where("id IS NOT NULL AND n_shingles > 0")
        representatives = linkable.groupBy("set_key").agg(
            F.min(F.struct("id", "bytes", "signature")).alias("first"),
            F.count("*").alias("copies"),
        )
        representatives = stage(representatives.select("set_key", "copies", "first.*"))
        duplicate_sets = representatives.where("copies > 1").select(
            "set_key", F.col("id").alias("root")
        )
        exact_edges = stage(
            linkable.join(duplicate_sets, "set_key")
            .select("id", "root")
            .where("id != root")
        )

        verified_edges = _verify_candidate_clusters(
            docs,
            representatives,
            cluster_by_hamming_distance(representatives, minhash, stage),
            minhash,
            stage,
        )
        components = connected_components(verified_edges.union(exact_edges), stage)
        return materialize(
            doc_signatures.join(
                broadcast_if_small(components), "id", "left"
            ).selectExpr(
                "id AS doc_id",
                "n_shingles",
                "coalesce(root, id) AS component_id",
                "root IS NULL AS kept",
            )
        )


def _assign_lsh_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``(id, bucket)`` rows, one for each signature chunk and masked position within it."""
    masked_chunks = F.array(
        *(F.col("chunk").bitwiseOR(_VALUE_MASK << shift) for shift in _SHIFTS.tolist())
    )
    return (
        signatures.select("id", F.posexplode("signature").alias("place", "chunk"))
        .select("id", "place", F.explode(masked_chunks).alias("rest"))
        .select("id", F.xxhash64("place", "rest").alias("bucket"))
    )


def cluster_by_hamming_distance(
    doc_signatures: DataFrame, minhash: MinHash, stage: Stage
) -> DataFrame:
    """Return ``(id, root)`` connected components, linking all pairs of staged signatures within the Hamming radius.

    Near duplicates collide in dozens of buckets, so buckets with the same smallest id are merged into one group. This
    preserves every candidate pair while including each signature only once per group.
    """
    signatures = doc_signatures.select("id", "signature")
    repartitioned = signatures.repartition(
        max(
            get_target_partition_count(doc_signatures.sparkSession),
            doc_signatures.count() // _SIGNATURES_PER_TASK,
        ),
        "id",
    )
    buckets = (
        _assign_lsh_buckets(repartitioned)
        .groupBy("bucket")
        .agg(F.min("id").alias("group"), F.count("*").alias("size"))
    )
    members = _assign_lsh_buckets(signatures).join(
        stage(buckets.where("size > 1").drop("size")), "bucket"
    )
    members = stage(
        members.selectExpr("group", "id", f"{8 * minhash.chunks}L AS bytes").distinct()
    )
    edges = find_spanning_edges(
        members, signatures, minhash.close_signatures, minhash.block_bytes, stage
    )
    return connected_components(edges, stage)


def _verify_candidate_clusters(
    docs: DataFrame,
    representatives: DataFrame,
    clusters: DataFrame,
    minhash: MinHash,
    stage: Stage,
) -> DataFrame:
    """Return edges verified against the full shingle sets. Only the texts of clustered documents are shuffled."""
    clustered = clusters.select(
        F.col("root").alias("group"), F.explode(F.array("id", "root")).alias("id")
    ).distinct()
    members = stage(clustered.join(representatives.select("id", "bytes"), "id"))
    texts = docs.withColumnRenamed("doc_id", "id")
    texts = stage(
        texts.join(broadcast_if_small(members.select("id")), "id", "left_semi")
    )
    return find_spanning_edges(
        members, texts, minhash.similar_texts, minhash.block_bytes, stage
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Drop near duplicates from ``docs``, keeping the smallest id in each component and preserving all columns.

    Rows with a null id or no words are also kept. Of rows that share an id, only the one whose text sorts last is kept.
    """
    dedup_status = (
        find_near_duplicates(docs, minhash)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = materialize(
        dedup_status.where("NOT kept OR count > 1").select("doc_id", "kept")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    result = rows.join(broadcast_if_small(affected_ids), "doc_id", "left_anti")
    if not (duplicate_ids := affected_ids.where("kept")).isEmpty():
        duplicate_id_rows = rows.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
        )
        result = result.union(
            duplicate_id_rows.groupBy("doc_id").agg(
                F.max_by("row", sanitize_text("row.text"))
            )
        )
    return result.select("row.*")
