"""Find connected components under a pairwise predicate within groups of any size.

Pairs are evaluated inside tasks and never materialized as rows: a task emits one link per member, to its component's
root. A group larger than one block is partitioned into several blocks, with a few probe members replicated to all of
them. In a large group of duplicates, most members connect through the probes and form the group's core, which needs no
further internal comparisons. Only non-core members are then compared against every block. The result is exact; the
cost is linear in the core size and quadratic only in the number of non-core members. When there are many of those, a
caller can use its knowledge of the predicate to split the group into smaller ones first.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ghg_ledger.execution import checkpoint_to_shared_dir
from ghg_ledger.llm.batches import rebatch_by_group
from ghg_ledger.llm.components import union_components
from ghg_ledger.llm.frames import store
from ghg_ledger.operators.keyed import null_safe_join, disable_broadcast

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Takes two arrays of row indices and returns a boolean mask of the linked pairs."""

_MEMBERS_PER_PROBE = 16
_NO_SIDE = -1
# Every group member is shuffled once per non-core block. Above this many blocks, splitting the group is cheaper.
_SKEW_THRESHOLD_BLOCKS = 16


@dataclass(frozen=True)
class BlockSize:
    """The target average size of a block, in rows and payload bytes."""

    rows: int = 512
    payload_bytes: int = 1 << 20

    def blocks_needed(self) -> Column:
        """Return an aggregate expression for the number of blocks a set of members needs."""
        fractional_blocks = F.greatest(
            F.count("*") / self.rows,
            F.sum(F.octet_length("payload")) / self.payload_bytes,
        )
        return F.least(F.ceil(fractional_blocks), F.count("*"))


def _iter_candidate_pairs(
    tiles: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield row indices and the offset to their paired rows in the same tile, skipping pairs on the same side."""
    left = np.arange(len(tiles))
    offset = 1
    tile_ends = np.searchsorted(tiles, tiles, "right")
    while len(left := left[left + offset < tile_ends[left]]):
        yield left[
            (sides[left] != sides[left + offset]) | (sides[left] == _NO_SIDE)
        ], offset
        offset += 1


def _find_tile_roots(
    tiles: np.ndarray, sides: np.ndarray, is_linked: PairPredicate
) -> np.ndarray:
    """Return the lowest row index in each row's connected component within its tile."""
    roots = np.arange(len(tiles))
    for left, offset in _iter_candidate_pairs(tiles, sides):
        if len(unconnected := left[roots[left] != roots[left + offset]]):
            matches = unconnected[is_linked(unconnected, unconnected + offset)]
            roots = union_components(roots, matches, matches + offset)
    return roots


def _connect_batches(
    make_test: Callable[[pa.Array], PairPredicate], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile", "payload"):
        roots = _find_tile_roots(
            batch["tile"].to_numpy(),
            batch["side"].to_numpy(),
            make_test(batch["payload"]),
        )
        yield batch.select(["group", "node", "blocks"]).append_column(
            "root", batch["node"].take(roots)
        )


def _connect_tiles(
    df: DataFrame, make_test: Callable[[pa.Array], PairPredicate], is_preferred: Column
) -> DataFrame:
    """Find connected components per ``tile``, choosing roots by ``is_preferred`` and then by lowest node id."""
    tiles = df.repartition("tile").sortWithinPartitions("tile", ~is_preferred, "node")
    projected = tiles.select("tile", "side", "group", "node", "blocks", "payload")
    return projected.mapInArrow(
        partial(_connect_batches, make_test),
        "group long, node long, blocks long, root long",
    )


def _build_non_core_tiles(
    members: DataFrame, block_links: DataFrame, block_size: BlockSize
) -> DataFrame:
    """Pair each non-core block with itself and with every later block in its group."""
    root_counts = block_links.groupBy("group", "root").count()
    core_roots = root_counts.groupBy("group").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    flagged_links = null_safe_join(
        block_links,
        core_roots.withColumn("is_core", F.lit(True)),
        ["group", "root"],
        "left",
    )
    core_flags = flagged_links.groupBy("group", "node", "blocks").agg(
        (F.count("is_core") > 0).alias("in_core")
    )
    flagged_members = store(members.join(core_flags, ["group", "node"]), "large-groups")
    block_counts = flagged_members.groupBy("group", "in_core").agg(
        block_size.blocks_needed().alias("needed")
    )
    layout = block_counts.groupBy("group").agg(
        F.sum(F.when(~F.col("in_core"), F.col("needed"))).alias("outer_blocks"),
        F.sum("needed").alias("all_blocks"),
    )
    in_core = F.col("in_core")
    n_outer = F.col("outer_blocks")
    n_total = F.col("all_blocks")
    salt = F.xxhash64("node")
    return (
        null_safe_join(flagged_members, layout.filter(n_outer > 0), ["group"])
        .withColumn(
            "block",
            F.when(in_core, n_outer + F.pmod(salt, n_total - n_outer)).otherwise(
                F.pmod(salt, n_outer)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(F.lit(0), F.when(in_core, n_outer).otherwise(n_total) - 1)
            ),
        )
        .withColumn(
            "tile",
            F.xxhash64(
                "group", F.least("block", "partner"), F.greatest("block", "partner")
            ),
        )
        .withColumn(
            "side",
            F.when(F.col("block") != F.col("partner"), F.col("block")).otherwise(
                _NO_SIDE
            ),
        )
    )


def _find_skewed_groups(block_links: DataFrame) -> DataFrame:
    """Return the groups whose non-core members fill more than ``_SKEW_THRESHOLD_BLOCKS`` blocks."""
    root_counts = block_links.groupBy("group", "blocks", "root").count()
    non_core_ratios = root_counts.groupBy("group", "blocks").agg(
        (1 - F.max("count") / F.sum("count")).alias("outside")
    )
    return non_core_ratios.filter(
        F.col("outside") * F.col("blocks") > _SKEW_THRESHOLD_BLOCKS
    ).select("group")


def link_within_groups(
    members: DataFrame,
    make_test: Callable[[pa.Array], PairPredicate],
    block_size: BlockSize = BlockSize(),
    split: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return (``node``, ``root``) links with the same connected components as all linked pairs within groups.

    ``members`` has long columns ``group`` and ``node`` and a string or binary ``payload``. ``make_test`` builds the
    pair predicate from a task's payloads. ``split`` regroups the members of skewed groups; it must keep every
    linked pair together, and may drop members that have no links.
    """
    members = store(members, "group-members")
    block_counts = members.groupBy("group").agg(
        block_size.blocks_needed().alias("blocks")
    )
    n_blocks = F.col("blocks")
    salt = F.xxhash64("node", "group")
    is_probe = (n_blocks > 1) & (F.pmod(salt, n_blocks * _MEMBERS_PER_PROBE) == 0)
    block_ids = F.when(is_probe, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(F.pmod(salt, n_blocks))
    )
    salted = null_safe_join(
        members, disable_broadcast(block_counts), ["group"]
    ).withColumn("block", F.explode(block_ids))
    salted = salted.withColumns(
        {"tile": F.xxhash64("group", "block"), "side": F.lit(_NO_SIDE)}
    )
    metrics = Observation()
    links = checkpoint_to_shared_dir(
        _connect_tiles(salted, make_test, is_probe).observe(
            metrics, F.count_if(n_blocks > 1).alias("members")
        )
    )
    link_dfs = [links]
    pending = links.filter(n_blocks > 1)
    if metrics.get["members"]:
        if (
            split
            and (
                skewed := store(_find_skewed_groups(pending), "crowded-groups")
            ).count()
        ):
            link_dfs.append(
                link_within_groups(
                    split(members.join(skewed, "group", "left_semi")),
                    make_test,
                    block_size,
                )
            )
            pending = pending.join(skewed, "group", "left_anti")
        link_dfs.append(
            _connect_tiles(
                _build_non_core_tiles(members, pending, block_size),
                make_test,
                F.col("in_core"),
            )
        )
    return reduce(
        DataFrame.union, (df.select("node", "root") for df in link_dfs)
    ).filter("node != root")


def _count_batches(
    make_test: Callable[[pa.Array], PairPredicate], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile", "payload"):
        is_linked = make_test(batch["payload"])
        weights = batch["weight"].to_numpy()
        neighbour_weights = np.zeros(len(batch), np.int64)
        for left, offset in _iter_candidate_pairs(
            batch["tile"].to_numpy(), batch["side"].to_numpy()
        ):
            matches = left[is_linked(left, left + offset)]
            neighbour_weights[matches] += weights[matches + offset]
            neighbour_weights[matches + offset] += weights[matches]
        yield pa.record_batch({"node": batch["node"], "partners": neighbour_weights})


def count_neighbours(
    members: DataFrame,
    make_test: Callable[[pa.Array], PairPredicate],
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return each ``node`` with ``partners``, the total ``weight`` of its neighbours within its group.

    Counting cannot skip pairs that are already connected, so every pair of blocks in a group is compared.
    """
    n_blocks = F.col("blocks")
    block = F.col("block")
    other_block = F.col("partner")
    block_counts = members.groupBy("group").agg(
        block_size.blocks_needed().alias("blocks")
    )
    salted = null_safe_join(members, disable_broadcast(block_counts), ["group"])
    salted = salted.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
    tiles = salted.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    ).select(
        F.xxhash64(
            "group", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        F.when(block != other_block, block).otherwise(_NO_SIDE).alias("side"),
        "node",
        "weight",
        "payload",
    )
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    counts = tiles.mapInArrow(
        partial(_count_batches, make_test), "node long, partners long"
    )
    return counts.groupBy("node").agg(F.sum("partners").alias("partners"))
