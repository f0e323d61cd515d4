"""Pack tokenised documents into training sequences with a grouping genetic algorithm (Falkenauer 1996).

Chunks are hash-partitioned into shards of bounded size. Each shard is optimised with an island model, one Spark group
per island. Between epochs, a shuffle migrates each island's best packing to its neighbour.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.llm.arrays import (
    binary_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from scoreloom.llm.texts import select_id_and_text, map_slices
from scoreloom.llm.vocabulary import Vocabulary
from scoreloom.runtime.workspace import materialize, get_target_partition_count

_CHUNK_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_POPULATION_SCHEMA = "shard BIGINT, island BIGINT, sizes ARRAY<INT>, bins ARRAY<INT>"
_UNASSIGNED_BIN = -1
_CROSSOVER_BINS = 12
_MUTATION_BINS = 6
_EXCHANGES = 2


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into chunks if it exceeds ``capacity``, partial chunk first.

    Each chunk has ``doc_id``, its index ``piece``, ``start``, ``length`` and ``ids``, encoded as little-endian uint32.
    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null id each produce their own chunks.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = vocabulary.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // capacity)
            row = parent_indices(counts_to_offsets(chunk_counts))
            chunk_index = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            end = token_counts[row] - (chunk_counts[row] - 1 - chunk_index) * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": chunk_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": binary_array(ids, counts_to_offsets(length)),
                }
            )

    return map_slices(select_id_and_text(docs), chunk_batches, _CHUNK_SCHEMA)


@dataclass(frozen=True)
class SearchSettings:
    """Genetic algorithm settings. Each island produces ``children`` per epoch, stopping early at the lower bound."""

    shard_pieces: int = 8192
    islands: int = 4
    population: int = 6
    epochs: int = 3
    children: int = 64
    seed: int = 0


class BinPacker:
    """Packs items with ``sizes`` in descending order. A packing maps each item to a bin id, contiguous from 0."""

    def __init__(
        self, sizes: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.sizes = sizes
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = max(
            math.ceil(sizes.sum() / capacity), np.count_nonzero(2 * sizes > capacity)
        )

    def fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins + 1, self.sizes)[1:].astype(np.int64)

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, since a nearly empty bin is easiest to eliminate."""
        loads = self.fills(bins)
        return len(loads), -int(loads @ loads)

    def best_fit(self, bins: np.ndarray, jitter: float = 0.0) -> np.ndarray:
        """Place unassigned items using best-fit decreasing, with the item order randomly perturbed by ``jitter``."""
        loads, stride = self.fills(bins), len(self.sizes)
        bins = np.append(np.cumsum(loads > 0) - 1, _UNASSIGNED_BIN)[bins].astype(
            np.int32
        )
        free_space = self.capacity - loads[loads > 0]
        items = np.flatnonzero(bins == _UNASSIGNED_BIN)
        items = items[
            np.argsort(
                -self.sizes[items] * (1 + jitter * self.random.random(len(items))),
                kind="stable",
            )
        ]
        # Encode each open bin as free space * stride + bin id, so the list sorts by free space.
        open_bins = np.sort(
            (free_space * stride + np.arange(len(free_space)))[free_space > 0]
        ).tolist()
        num_bins = len(free_space)
        assignments = []
        for scaled_size in (self.sizes[items].astype(np.int64) * stride).tolist():
            index = bisect_left(open_bins, scaled_size)
            if index < len(open_bins):
                entry = open_bins.pop(index)
            else:
                entry = self.capacity * stride + num_bins
                num_bins = num_bins + 1
            assignments.append(entry % stride)
            if entry - scaled_size >= stride:
                insort(open_bins, entry - scaled_size)
        bins[items] = assignments
        return bins

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Copy well-filled donor bins into the recipient, unassigning the other items of any bins they overlap.

        Candidates are the donor bins containing an item whose bin in the recipient is not full.
        """
        candidates = np.unique(donor[self.fills(recipient)[recipient] < self.capacity])
        candidates = self.random.permutation(candidates)[: 3 * _CROSSOVER_BINS]
        fullest = candidates[np.argsort(-self.fills(donor)[candidates], kind="stable")]
        injected = np.isin(donor, fullest[: math.ceil(len(fullest) / 3)])
        child = np.where(
            np.isin(recipient, recipient[injected]), _UNASSIGNED_BIN, recipient
        )
        child[injected] = recipient.max() + 1 + donor[injected]
        return child

    def mutate(self, bins: np.ndarray) -> np.ndarray:
        """Unassign the items of a few randomly sampled bins, weighted by free space."""
        free_space = self.capacity - (loads := self.fills(bins))
        sample_keys = (
            (free_space + 1)
            * (loads > 0)
            / self.random.exponential(size=len(free_space))
        )
        return np.where(
            np.isin(
                bins,
                np.argsort(-sample_keys)[: self.random.integers(_MUTATION_BINS + 1)],
            ),
            _UNASSIGNED_BIN,
            bins,
        )

    def exchange(self, bins: np.ndarray) -> np.ndarray:
        """Swap unassigned items with smaller assigned ones where they fit, leaving the smaller items to reinsert."""
        bins, free_space = bins.copy(), np.append(self.capacity - self.fills(bins), 0)
        movable = np.flatnonzero((free_space[bins] > 0) | (bins == _UNASSIGNED_BIN))
        for item in np.flatnonzero(bins == _UNASSIGNED_BIN):
            for _ in range(_EXCHANGES):
                gains = self.sizes[item] - self.sizes[movable]
                best = np.argmax(gains * (gains <= free_space[bins[movable]]))
                smaller = movable[best]
                if not 0 < gains[best] <= free_space[bins[smaller]]:
                    break
                free_space[bins[smaller]] -= gains[best]
                bins[item], bins[smaller], item = (
                    bins[smaller],
                    _UNASSIGNED_BIN,
                    smaller,
                )
        return bins

    def evolve(
        self, packings: list[np.ndarray], settings: SearchSettings
    ) -> list[np.ndarray]:
        """Run one epoch and return packings best first. New islands are seeded with best-fit decreasing variants."""
        unassigned = np.full(len(self.sizes), _UNASSIGNED_BIN)
        packings = packings or [
            self.best_fit(unassigned, jitter)
            for jitter in np.linspace(0, 0.5, settings.population)
        ]
        population = {
            self.cost(bins): bins for bins in sorted(packings, key=np.ndarray.tobytes)
        }
        for _ in range(settings.children):
            ranked = sorted(population)[: settings.population]
            if ranked[0][0] == self.fewest_bins:
                break
            population = {cost: population[cost] for cost in ranked}
            recipient, donor = (
                population[ranked[rank]]
                for rank in sorted(self.random.integers(len(ranked), size=2))
            )
            child = self.best_fit(
                self.exchange(self.mutate(self.crossover(recipient, donor))),
                self.random.random(),
            )
            population.setdefault(self.cost(child), child)
        return [population[cost] for cost in sorted(population)[: settings.population]]


def pack_sequences(
    chunks: DataFrame, capacity: int, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Bin-pack rows by ``length``, adding ``sequence_id`` and ``offset`` from the packing with fewest sequences found.

    Existing columns with those two names are replaced and all others are preserved. Rows whose length is null or
    outside 1 to ``capacity`` get nulls. Duplicate rows are each packed, and empty input gives empty output. Ties in
    length are broken by row hash, so the result doesn't depend on the order or partitioning of the input.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    num_partitions = get_target_partition_count(chunks.sparkSession)
    num_shards = max(1, math.ceil(chunks.count() / settings.shard_pieces))
    has_valid_length = F.col("length").between(1, capacity).eqNullSafe(True)
    items = chunks.where(has_valid_length).select(
        F.struct("*").alias("row"), F.col("length").cast("int").alias("size")
    )
    items = items.withColumn("tie", F.xxhash64("row")).withColumn(
        "shard", F.pmod("tie", F.lit(num_shards))
    )

    def make_epoch_fn(epoch: int):
        def evolve_island(island: pa.Table) -> pa.Table:
            shard_id = island["shard"][0].as_py()
            island_id = island["island"][0].as_py()
            sizes = island["sizes"][0].values.to_numpy()
            packer = BinPacker(
                sizes,
                capacity,
                np.random.default_rng([settings.seed, shard_id, island_id, epoch]),
            )
            packings = packer.evolve(
                [bins.values.to_numpy() for bins in island["bins"].drop_null()],
                settings,
            )
            routed_packings = [((island_id + 1) % settings.islands, packings[0])]
            routed_packings += [
                (island_id, bins) for bins in packings if epoch < settings.epochs - 1
            ]
            rows = [
                {"shard": shard_id, "island": target, "sizes": sizes, "bins": bins}
                for target, bins in routed_packings
            ]
            return pa.Table.from_pylist(rows)

        return evolve_island

    def assign_sequences(shard: pa.Table, elites: pa.Table) -> pa.Table:
        shard = shard.sort_by([("size", "descending"), ("tie", "ascending")])
        sizes = shard["size"].to_numpy()
        num_full = np.count_nonzero(sizes == capacity)
        packer = BinPacker(
            sizes[num_full:], capacity, np.random.default_rng(settings.seed)
        )
        packings = sorted(
            (bins.values.to_numpy() for bins in elites["bins"]), key=np.ndarray.tobytes
        )
        bins = np.concatenate(
            [
                np.arange(num_full),
                num_full + min(packings, key=packer.cost, default=sizes[:0]),
            ]
        )
        sequence_id = (shard["shard"][0].as_py() << 32) + bins
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": sequence_id,
                "offset": _offsets(bins, sizes),
            }
        )

    # Full-length chunks each fill a sequence, so exclude them from the search.
    sizes = F.sort_array(F.collect_list("size"), asc=False).alias("sizes")
    individuals = items.where(F.col("size") < capacity).groupBy("shard").agg(sizes)
    individuals = individuals.selectExpr(
        "*",
        f"explode(sequence(0L, {settings.islands - 1})) AS island",
        "CAST(NULL AS ARRAY<INT>) AS bins",
    )
    for epoch in range(settings.epochs):
        islands = individuals.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        individuals = islands.applyInArrow(make_epoch_fn(epoch), _POPULATION_SCHEMA)
    schema = (
        StructType([items.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = (
        items.groupBy("shard")
        .cogroup(individuals.drop("sizes").groupBy("shard"))
        .applyInArrow(assign_sequences, schema)
    )
    return packed.select("row.*", "sequence_id", "offset").unionByName(
        chunks.where(~has_valid_length), allowMissingColumns=True
    )


def _offsets(bins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each item's offset within its bin, the total size of the items before it."""
    order = np.argsort(bins, kind="stable")
    offsets = np.empty(len(bins), np.int64)
    prefix_sums = counts_to_offsets(sizes[order])[:-1]
    bin_bounds = run_offsets(bins[order])
    offsets[order] = prefix_sums - prefix_sums[bin_bounds[parent_indices(bin_bounds)]]
    return offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks by ``sequence_id`` into concatenated ``ids``, with their ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
