"""Find connected members of each group without materialising all pairs or sending a large group to a single task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import reduce_lists, run_offsets
from scoreloom.llm.texts import slice_bounds
from scoreloom.operators.lookup import broadcast_if_small
from scoreloom.runtime.workspace import Stage, get_target_partition_count

# Takes a row index and candidate indices in the same batch, and returns a mask of the candidates linked to that row.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]

_TILE_KEYS = ["group", "low", "high"]
_TILE_RESULT_SCHEMA = "group BIGINT, id BIGINT, bytes BIGINT, pivot BIGINT, root BIGINT"


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], LinkPredicate],
    block_bytes: int,
    stage: Stage,
) -> DataFrame:
    """Return staged ``(id, root)`` edges with the same connectivity as an all-pairs comparison within each group.

    ``members`` is a staged table of ``group``, ``id`` and ``bytes``, the size of that id's row in ``payloads``.
    ``make_predicate`` takes a batch of payload rows and returns the link predicate for it.

    A group larger than ``block_bytes`` is hash-partitioned into blocks, and its smallest id, the pivot, is replicated
    to each. Members connected to the pivot within their block are not compared with each other again. Only the rest
    are compared across blocks, one pair of blocks per tile, so a group of near duplicates takes linear time at any size.
    """

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, F.col("bytes"))) / block_bytes),
            F.count_if(condition),
        )

    def compare_within_tiles(tiled: DataFrame) -> DataFrame:
        rows = tiled.select(*_TILE_KEYS, "id", "bytes", "pivot", "root").join(
            payloads, "id"
        )
        sorted_rows = rows.repartition(
            get_target_partition_count(rows.sparkSession), *_TILE_KEYS
        ).sortWithinPartitions(*_TILE_KEYS)
        return sorted_rows.mapInArrow(
            lambda batches: _connect_tiles(batches, make_predicate), _TILE_RESULT_SCHEMA
        )

    group_sizes = members.groupBy("group").agg(
        F.min("id").alias("pivot"), count_blocks(F.lit(True)).alias("blocks")
    )
    large_groups = stage(group_sizes.where("blocks > 1"))
    block_ids_expr = "if(id = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(id), coalesce(blocks, 1))))"
    blocked = members.join(broadcast_if_small(large_groups), "group", "left")
    blocked = blocked.selectExpr(
        "*", f"explode({block_ids_expr}) AS low", "0L AS high", "id AS root"
    )
    block_components = stage(
        compare_within_tiles(blocked).where("id != root OR pivot IS NOT NULL")
    )
    edges = block_components.where("id != root").select("id", "root")

    large_group_members = block_components.where("pivot IS NOT NULL")
    is_unresolved = F.col("root") != F.col("pivot")
    if large_group_members.where(is_unresolved).isEmpty():
        return edges
    block_counts = large_group_members.groupBy("group").agg(
        count_blocks(is_unresolved).alias("strays"),
        count_blocks(~is_unresolved).alias("settled"),
    )
    tiled = (
        large_group_members.join(
            broadcast_if_small(stage(block_counts.where("strays > 0"))), "group"
        )
        .selectExpr(
            "*",
            "if(root != pivot, pmod(xxhash64(id), strays), strays + pmod(xxhash64(id), settled)) AS own",
            "explode(sequence(0L, strays - 1 + if(root != pivot, settled, 0))) AS other",
        )
        .where("own != other")
        .withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
    )
    return edges.union(
        stage(
            compare_within_tiles(tiled)
            .where("id != root")
            .select("id", "root")
            .distinct()
        )
    )


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*(batch[name].to_numpy() for name in _TILE_KEYS))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into size-bounded batches without splitting a tile."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        starts = _tile_offsets(rows)[:-1]
        for first, end in slice_bounds(
            reduce_lists(rows["bytes"].to_numpy()[: starts[-1]], starts)
        ):
            yield rows[starts[first] : starts[end]]
        carryover = [rows[starts[-1] :]]
    yield from carryover


def _connect_tiles(
    batches: Iterator[pa.RecordBatch],
    make_predicate: Callable[[pa.RecordBatch], LinkPredicate],
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        is_linked = make_predicate(batch)
        roots = batch["root"].to_numpy().copy()
        offsets = _tile_offsets(batch).tolist()
        for start, end in zip(offsets[:-1], offsets[1:]):
            _merge_components(np.arange(start, end), roots, is_linked)
        yield batch.select(["group", "id", "bytes", "pivot"]).append_column(
            "root", pa.array(roots)
        )


def _merge_components(
    unvisited: np.ndarray, roots: np.ndarray, is_linked: LinkPredicate
) -> None:
    """Label each component with its smallest root in place, by breadth-first search over unvisited rows only."""
    while len(unvisited) > 1:
        same_root = roots[unvisited] == roots[unvisited[0]]
        component = unvisited[same_root].tolist()
        unvisited = unvisited[~same_root]
        for row in component:
            if not len(unvisited):
                break
            if (matched := is_linked(row, unvisited)).any():
                matched = np.isin(roots[unvisited], roots[unvisited[matched]])
                component += unvisited[matched].tolist()
                unvisited = unvisited[~matched]
        roots[component] = roots[component].min()
