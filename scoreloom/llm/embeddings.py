"""Near-duplicate detection for embeddings using an inverted multi-index (Babenko and Lempitsky 2012).

Each vector is split into two subvectors with separate k-means codebooks, and each pair of centroids defines a cell. A
vector is indexed in its nearest cell and probes all cells within a distance margin calibrated to the target recall.
Every candidate pair is verified by cosine similarity.

A very large cluster of near-duplicates would produce a quadratic number of candidate pairs. However, vectors within
half the threshold angle of a common centre (the cluster's core) are all linked by the triangle inequality, so their
links are counted without pairwise comparison.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import (
    flatten_lists,
    list_array,
    counts_to_offsets,
    parent_indices,
    struct_array,
)
from scoreloom.llm.components import connected_components, find_component_roots
from scoreloom.operators.lookup import broadcast_if_small
from scoreloom.runtime.workspace import (
    Stage,
    materialize,
    staging,
    get_target_partition_count,
)

_log = logging.getLogger(__name__)

_VALID_VECTOR_FILTER = "exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf')) AND id IS NOT NULL"
_KMEANS_ITERATIONS = 12
_SAMPLES_PER_CENTROID = 16
_CALIBRATION_PAIRS = 4096
_MATRIX_BLOCK_ROWS = 1024
_PROBES_PER_INDEXED_VECTOR = 4
# Number of sample vectors tried as core seeds, enough to find cores that contain about 0.3% of the rows or more.
_CORE_CANDIDATES = 1024
_CORE_SAMPLE = 8192
_NO_CORE = -1
# Strict upper bound on the squared distance between a unit vector and any cell.
_MAX_MARGIN = 6.0


@dataclass(frozen=True)
class IndexSettings:
    """Vector index configuration. Only the codebooks are fitted on a sample, of at most ``sample_values`` scalars.

    ``target_recall`` is the desired recall for the hardest pairs, those exactly at ``min_cosine``. Actual recall is
    measured by brute force on ``recall_queries`` vectors; if it is below ``min_recall``, the search is retried with
    twice the margin. The grid targets ``cell_rows`` vectors per cell, and a task compares about ``block_rows`` of a
    cell's indexed vectors with four times as many query vectors at a time.
    """

    min_cosine: float = 0.95
    target_recall: float = 0.99
    min_recall: float = 0.9
    recall_queries: int = 500
    cell_rows: int = 128
    block_rows: int = 512
    sample_values: int = 1 << 21
    seed: int = 0


@dataclass(frozen=True)
class Cores:
    """Centres of large near-duplicate clusters, and the minimum cosine similarity to a centre for core membership."""

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, row_count: int, settings: IndexSettings
    ) -> "Cores":
        """Find cores larger than one block. Missing a core slows the search but does not lose links."""
        # Cosine of half the threshold angle, plus a tolerance for rounding error.
        core_threshold = math.sqrt((1 + settings.min_cosine) / 2) + 1e-9
        centres = sample[:0]
        unassigned = sample[:_CORE_SAMPLE]
        samples_per_block = max(2, settings.block_rows * len(unassigned) / row_count)
        for candidate in sample[:_CORE_CANDIDATES]:
            neighbours = unassigned[unassigned @ candidate >= settings.min_cosine]
            if len(neighbours) > samples_per_block:
                centre = _l2_normalize(neighbours.mean(axis=0, keepdims=True))
                if (
                    in_core := unassigned @ centre[0] >= core_threshold
                ).sum() > samples_per_block:
                    centres = np.vstack([centres, centre])
                    unassigned = unassigned[~in_core]
        return cls(centres, core_threshold)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first core containing each unit vector, or ``_NO_CORE``."""
        if not len(self.centres):
            return np.full(len(vectors), _NO_CORE)
        in_core = vectors @ self.centres.T >= self.min_cosine
        return np.where(in_core.any(axis=1), in_core.argmax(axis=1), _NO_CORE)

    def collapsed(self, vectors: np.ndarray) -> np.ndarray:
        """Return the core centres followed by the vectors that belong to no core."""
        return np.vstack(
            [
                self.centres,
                *(block[self.of(block) == _NO_CORE] for block in _iter_blocks(vectors)),
            ]
        )


@dataclass(frozen=True)
class MultiIndex:
    """Two subvector codebooks, and the margin by which a probed cell's squared distance may exceed the minimum."""

    codebooks: tuple[np.ndarray, np.ndarray]
    margin: float = _MAX_MARGIN
    cores: Cores = Cores(np.empty((0, 0)), 1.0)

    @classmethod
    def fit(
        cls, sample: np.ndarray, row_count: int, settings: IndexSettings
    ) -> "MultiIndex":
        """Fit an index for a table of ``row_count`` vectors from a sample of unit vectors."""
        rng = np.random.default_rng(settings.seed)
        cores = Cores.fit(sample, row_count, settings)
        # Without collapsing, a core would attract many centroids and each member would probe all of their cells.
        sample = cores.collapsed(sample)
        n_centroids = min(
            math.ceil(math.sqrt(row_count / settings.cell_rows)),
            len(sample) // _SAMPLES_PER_CENTROID,
        )
        if n_centroids < 2:
            return cls(_split_subvectors(np.zeros((1, sample.shape[1]))), cores=cores)
        index = cls(
            tuple(_fit_kmeans(half, n_centroids) for half in _split_subvectors(sample)),
            cores=cores,
        )

        # Calibrate the margin by pairing sample vectors with synthetic neighbours exactly at the cosine threshold.
        # Perturb along directions in which the data vary, since those are the ones that cross cell boundaries.
        anchors, start, end = sample[
            rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
        ]
        directions = end - start + rng.normal(0, 1e-6, anchors.shape)
        directions = _l2_normalize(
            directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
        )
        neighbours = (
            settings.min_cosine * anchors
            + math.sqrt(1 - settings.min_cosine**2) * directions
        )
        required_margins = np.minimum(
            index._gaps(anchors, neighbours), index._gaps(neighbours, anchors)
        )
        return replace(
            index,
            margin=float(
                np.quantile(required_margins, settings.target_recall, method="higher")
            ),
        )

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _distances(half, codebook)
            for half, codebook in zip(_split_subvectors(vectors), self.codebooks)
        ]

    def _gaps(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the margin each query vector needs to probe the cell in which its target is indexed."""
        distances = zip(self._distances(queries), self._distances(targets))
        return sum(
            query[np.arange(len(query)), target.argmin(axis=1)] - query.min(axis=1)
            for query, target in distances
        )

    def widened(self) -> "MultiIndex":
        return replace(self, margin=2 * self.margin + 0.01)

    def traverse(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """At each step, yield the indices of vectors with another cell within the margin, and their next cell ids.

        Uses the multi-sequence algorithm: with both codebooks sorted by distance, the nearest remaining cell is the
        first unprobed cell in one of the grid's rows.
        """
        distances = self._distances(vectors)
        sort_orders = [np.argsort(dist, axis=1, kind="stable") for dist in distances]
        row_dist, col_dist = (
            np.sort(dist, axis=1) - dist.min(axis=1, keepdims=True)
            for dist in distances
        )
        active = np.arange(len(vectors))
        n_centroids = row_dist.shape[1]
        next_col = np.zeros(row_dist.shape, np.int32)
        col_dist = np.column_stack([col_dist, np.full(len(vectors), np.inf)])
        for step in range(1, n_centroids**2 + 1):
            frontier = (
                row_dist[active, :step]
                + col_dist[active[:, None], next_col[active, :step]]
            )
            in_margin = frontier.min(axis=1) <= self.margin
            active = active[in_margin]
            row = frontier[in_margin].argmin(axis=1)
            if not len(active):
                return
            yield active, sort_orders[0][active, row] * n_centroids + sort_orders[1][
                active, next_col[active, row]
            ]
            next_col[active, row] += 1


def _split_subvectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return vectors[:, : vectors.shape[1] // 2], vectors[:, vectors.shape[1] // 2 :]


def _iter_blocks(vectors: np.ndarray) -> Iterator[np.ndarray]:
    return (
        vectors[start : start + _MATRIX_BLOCK_ROWS]
        for start in range(0, len(vectors), _MATRIX_BLOCK_ROWS)
    )


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, minus each vector's squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _distances(block, centroids).argmin(axis=1)
                for block in _iter_blocks(points)
            ]
        )
        counts = np.bincount(labels, minlength=n_centroids)
        for axis, values in enumerate(points.T):
            np.divide(
                np.bincount(labels, values, n_centroids),
                counts,
                out=centroids[:, axis],
                where=counts > 0,
            )
    return centroids


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    tiny = np.finfo(float).tiny
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), tiny)


def _select_unit_vectors_by_dimension(
    vectors: pa.ListArray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and L2-normalised values of the vectors with the given dimension."""
    indices = np.flatnonzero(vectors.value_lengths().to_numpy() == dimension)
    return indices, _l2_normalize(
        vectors.take(indices).flatten().to_numpy().reshape(-1, dimension).astype(float)
    )


def _select_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.selectExpr("CAST(vec_id AS BIGINT) AS id", "embedding AS vector")


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two vectors are linked if the index yields them as a candidate pair and their double-precision cosine similarity is
    at least ``min_cosine``. Each connected component is identified by its smallest id, which is the one kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different
    dimensions are never linked to each other. Rows with a null id are excluded from the search and kept with a null
    component. Duplicate rows count as copies of each other, and rows with the same id share a component. Other columns
    are ignored, and empty input produces empty output.
    """
    key = F.when(
        F.expr(_VALID_VECTOR_FILTER),
        F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")),
    )
    keyed = _select_vectors(embeddings).withColumn("key", key)
    with staging(embeddings.sparkSession) as stage:
        # Deduplicate identical vectors so that each is searched once, under its smallest id.
        distinct = keyed.where("key IS NOT NULL").groupBy("key")
        distinct = stage(
            distinct.agg(
                *map(F.expr, ["min(id) id", "count(*) copies", "first(vector) vector"])
            )
        )
        indexes = _fit_indexes(distinct, settings)
        while True:
            indexed = stage(index_vectors(distinct, indexes))
            verified = _verify_candidate_pairs(
                assign_tiles(indexed, settings, stage), settings
            )
            links = stage(verified.unionByName(_find_links_within_cores(indexed)))
            result = materialize(_expand_links_to_rows(keyed, distinct, links, stage))
            recall = measure_recall(
                embeddings, result, settings.min_cosine, settings.recall_queries
            )
            _log.info("the recall against brute force is %.3f", recall)
            if recall >= settings.min_recall or all(
                index.margin >= _MAX_MARGIN for index in indexes.values()
            ):
                return result
            indexes = {
                dimension: index.widened() for dimension, index in indexes.items()
            }


def _expand_links_to_rows(
    keyed: DataFrame, distinct: DataFrame, links: DataFrame, stage: Stage
) -> DataFrame:
    """Sum near- and exact-duplicate links per distinct vector, then join the counts and components to every row."""
    totals = distinct.selectExpr("key", "id", "copies - 1 AS n_links").unionByName(
        links.drop("root")
    )
    totals = totals.groupBy("key", F.col("id").alias("root")).agg(
        F.sum("n_links").alias("n_links")
    )
    rows = stage(
        keyed.drop("vector").join(
            broadcast_if_small(stage(totals.where("n_links > 0"))), "key", "left"
        )
    )
    edges = (
        links.select("id", "root").union(rows.select("id", "root")).where("id != root")
    )
    rows = rows.drop("root").join(
        broadcast_if_small(connected_components(edges, stage)), "id", "left"
    )
    return rows.selectExpr(
        "id AS vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
    )


def _fit_indexes(distinct: DataFrame, settings: IndexSettings) -> dict[int, MultiIndex]:
    """Fit one index per vector dimension in the input. Normally all vectors have the same dimension."""
    counts = dict(distinct.groupBy(F.size("vector")).count().collect())
    sampled = distinct.orderBy(F.xxhash64("key", F.lit(settings.seed))).limit(
        settings.sample_values // max([1, *counts])
    )
    vectors = sampled.select("vector").toArrow()["vector"].combine_chunks()
    return {
        dim: MultiIndex.fit(
            _select_unit_vectors_by_dimension(vectors, dim)[1], count, settings
        )
        for dim, count in counts.items()
    }


def index_vectors(vectors: DataFrame, indexes: Mapping[int, MultiIndex]) -> DataFrame:
    """Add each ``vector``'s ``core`` and the ``cells`` it probes, nearest first. Cell ids encode the dimension."""

    @F.arrow_udf("struct<cells: array<bigint>, core: bigint>")
    def assign_cells_and_core(batch: pa.Array) -> pa.Array:
        query_indices = []
        cells = []
        cores = np.empty(len(batch), np.int64)
        for dimension in np.unique(batch.value_lengths()).tolist():
            for start in range(0, len(batch), _MATRIX_BLOCK_ROWS):
                indices, unit_vectors = _select_unit_vectors_by_dimension(
                    batch[start : start + _MATRIX_BLOCK_ROWS], dimension
                )
                cores[start + indices] = indexes[dimension].cores.of(unit_vectors)
                for active, cell_ids in indexes[dimension].traverse(unit_vectors):
                    query_indices.append(start + indices[active])
                    cells.append((dimension << 40) + cell_ids)
        query_indices = np.concatenate(query_indices)
        cells = np.concatenate(cells)
        probed_cells = list_array(
            cells[np.argsort(query_indices, kind="stable")],
            counts_to_offsets(np.bincount(query_indices)),
        )
        return struct_array(cells=probed_cells, core=cores)

    return vectors.withColumn("located", assign_cells_and_core("vector")).select(
        *vectors.columns, "located.*"
    )


def _find_links_within_cores(indexed: DataFrame) -> DataFrame:
    """Return each core member's count of links to the other members, and the smallest id in its core."""
    members = indexed.where(F.col("core") != _NO_CORE).withColumn(
        "dimension", F.size("vector")
    )
    totals = members.groupBy("dimension", "core").agg(
        F.sum("copies").alias("members"), F.min("id").alias("root")
    )
    # Safe to broadcast: there are fewer cores than sample vectors.
    with_totals = members.join(F.broadcast(totals), ["dimension", "core"])
    return with_totals.selectExpr("key", "id", "members - copies AS n_links", "root")


def assign_tiles(
    indexed: DataFrame, settings: IndexSettings, stage: Stage
) -> DataFrame:
    """Return one row per vector and assigned tile, where a tile is keyed by ``cell``, ``row`` and ``col``.

    ``resides`` marks a tile's indexed vectors and ``visits`` marks its query vectors. A skewed cell is split into one
    tile per pair of indexed block and query block. Its largest core gets separate blocks, numbered after the others,
    which are never compared with each other.
    """
    probes = indexed.selectExpr("*", "explode(cells) AS cell").withColumn(
        "at_home", F.expr("cell = cells[0]")
    )
    tile_height = settings.block_rows
    tile_width = _PROBES_PER_INDEXED_VECTOR * settings.block_rows
    block_counts = (
        probes.groupBy("cell", "core")
        .agg(F.count_if("at_home").alias("residents"), F.count("*").alias("visitors"))
        .groupBy("cell")
        .agg(
            F.sum("residents").alias("residents"),
            F.sum("visitors").alias("visitors"),
            F.max(
                F.when(
                    F.col("core") != _NO_CORE, F.struct("residents", "visitors", "core")
                )
            ).alias("largest"),
        )
        .where("residents > 0")
        .selectExpr(
            "cell",
            "largest.core AS largest_core",
            f"int(ceil((residents - zeroifnull(largest.residents)) / {tile_height})) AS down",
            f"int(ceil((visitors - zeroifnull(largest.visitors)) / {tile_width})) AS across",
            f"int(ceil(zeroifnull(largest.residents) / {tile_height})) AS core_down",
            f"int(ceil(zeroifnull(largest.visitors) / {tile_width})) AS core_across",
        )
    )
    block_id_sql = "if(in_core, {0}, 0) + int(pmod(xxhash64(key), greatest(if(in_core, core_{0}, {0}), 1)))".format
    paired_blocks_sql = "array_repeat(0, {0} + if(in_core, 0, core_{0}))".format
    tiles_sql = f"""array_union(
        transform({paired_blocks_sql("down")}, (_, row) -> struct(row, own_col AS col)),
        if(at_home, transform({paired_blocks_sql("across")}, (_, col) -> struct(own_row AS row, col)), array()))"""
    return (
        probes.join(broadcast_if_small(stage(block_counts)), "cell")
        .withColumn("in_core", F.expr("core <=> largest_core"))
        .selectExpr(
            "*",
            f"{block_id_sql('down')} AS own_row",
            f"{block_id_sql('across')} AS own_col",
        )
        .selectExpr("*", f"inline({tiles_sql})")
        .withColumns(
            {
                "resides": F.expr("at_home AND row = own_row"),
                "visits": F.expr("col = own_col"),
            }
        )
        .select(*indexed.columns, "cell", "row", "col", "resides", "visits")
    )


def _verify_candidate_pairs(tiled: DataFrame, settings: IndexSettings) -> DataFrame:
    """Return each linked vector's link count and smallest reachable id per tile. Pairs are never shuffled."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids, copies, cores = (
            tile[name].to_numpy() for name in ("id", "copies", "core")
        )
        indexed_rows = np.flatnonzero(tile["resides"].to_numpy())
        query_rows = np.flatnonzero(tile["visits"].to_numpy())
        _, unit_vectors = _select_unit_vectors_by_dimension(
            tile["vector"].combine_chunks(), len(tile["vector"][0])
        )
        same_core = (cores[indexed_rows, None] == cores[query_rows]) & (
            cores[query_rows] != _NO_CORE
        )
        left, right = np.nonzero(
            (
                unit_vectors[indexed_rows] @ unit_vectors[query_rows].T
                >= settings.min_cosine
            )
            & ~same_core
        )
        left, right = indexed_rows[left], query_rows[right]
        # Two vectors that probe each other's cells are paired twice. Deduplicate these pairs by key order.
        cells, offsets = flatten_lists(tile["cells"].combine_chunks())
        unique_ids, cells = np.unique(cells, return_inverse=True)
        is_mutual = np.isin(
            left * len(unique_ids) + cells[offsets[right]],
            parent_indices(offsets) * len(unique_ids) + cells,
        )
        sort_keys = tile["key"].combine_chunks().field(0).to_numpy()
        left, right = (
            side[~is_mutual | (sort_keys[left] < sort_keys[right])]
            for side in (left, right)
        )
        n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        linked_rows, (unique_ids, roots) = np.flatnonzero(
            n_links
        ), find_component_roots(ids[left], ids[right])
        root = roots[np.searchsorted(unique_ids, ids[linked_rows])]
        n_links = n_links[linked_rows].astype(np.int64)
        return pa.table(
            {
                "key": tile["key"].take(linked_rows),
                "id": ids[linked_rows],
                "n_links": n_links,
                "root": root,
            }
        )

    tiles = tiled.repartition(
        get_target_partition_count(tiled.sparkSession), "cell", "row", "col"
    ).groupBy("cell", "row", "col")
    return tiles.applyInArrow(
        verify_tile,
        tiled.selectExpr("key", "id", "copies AS n_links", "id AS root").schema,
    )


def measure_recall(
    embeddings: DataFrame, result: DataFrame, min_cosine: float, n_queries: int
) -> float:
    """Estimate the link recall of ``result`` by comparing a sample of vectors against all rows by brute force."""
    valid_vectors = _select_vectors(embeddings).where(_VALID_VECTOR_FILTER)
    with_link_counts = valid_vectors.join(
        result.selectExpr("vec_id AS id", "n_links"), "id"
    )
    sample = with_link_counts.orderBy(F.xxhash64("id")).limit(n_queries).toArrow()
    queries = sample["vector"].combine_chunks()

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries_by_dim = {
            dim: _select_unit_vectors_by_dimension(queries, dim)[1]
            for dim in set(queries.value_lengths().to_pylist())
        }
        for batch in batches:
            similarities = (
                _select_unit_vectors_by_dimension(batch["vector"], dim)[1] @ matrix.T
                for dim, matrix in queries_by_dim.items()
            )
            yield pa.record_batch(
                {
                    "links": [
                        sum(
                            np.count_nonzero(cosines >= min_cosine)
                            for cosines in similarities
                        )
                    ]
                }
            )

    links_including_self = (
        valid_vectors.mapInArrow(count_links, "links BIGINT")
        .agg(F.sum("links"))
        .first()[0]
        or 0
    )
    return (
        sum(sample["n_links"].to_pylist()) / true_links
        if (true_links := links_including_self - len(sample))
        else 1.0
    )
