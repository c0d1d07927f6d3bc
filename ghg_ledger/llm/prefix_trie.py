"""A prefix trie over conversation turns, used to estimate the savings from prefix caching.

Conversations are sorted by turn sequence, and each records its longest common prefix (*LCP*): the number of leading
turns it shares with the previous one. The members of a prefix of ``d`` turns then form a contiguous interval in which
no LCP is below ``d``. Each prefix finds its bounds independently, by binary search on a range-minimum sparse table,
so no sequential stack-based scan is needed, and a node's metrics are sums and minima over its interval.

The table has two levels. The sorted conversations are partitioned into blocks, each with a task-local table, and a
global table of block minima locates the block in which an interval starts. A node that spans blocks is aggregated
from one fragment per block, so a prefix can have any number of members.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghg_ledger.llm import arrays
from ghg_ledger.llm.batches import limit_arrow_batch_size, broadcast_model
from ghg_ledger.llm.frames import store
from ghg_ledger.llm.range_minimum import SparseTable
from ghg_ledger.operators.keyed import null_safe_join
from ghg_ledger.operators.numbering import with_row_number

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)

# One value per block is collected to the driver, and the resulting sparse table (at most 5 MB) is broadcast.
_MAX_BLOCKS = 1 << 16
_TURN_BYTES = 16
# Sentinel LCP before the first and after the last conversation, which bounds even the root's interval.
_NO_NEIGHBOUR = -1
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_FRAGMENT_SCHEMA = """block long, depth long, origin long, conv_id long, first long, parent_conv_id long, parent_origin long,
    n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"""


def _build_turn_sequences(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return each conversation's concatenated turn digests (``sequence``) and text lengths (``sizes``)."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    length_prefixed = F.concat(
        F.octet_length(role).cast("string"), F.lit(":"), role, text
    )
    digest = F.substring(F.sha2(length_prefixed, 256), 1, 2 * _TURN_BYTES).alias(
        "digest"
    )
    conv_id = F.col("conv_id").cast("long")
    hashed_turns = turns.select(
        conv_id, F.struct("turn", digest, F.length(text).alias("size")).alias("turn")
    )
    if conv_ids is not None:
        hashed_turns = hashed_turns.unionByName(
            conv_ids.select(conv_id), allowMissingColumns=True
        )
    conversations = hashed_turns.filter("conv_id IS NOT NULL").groupBy("conv_id")
    conversations = conversations.agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    sequence = F.unhex(F.array_join("turns.digest", "")).alias("sequence")
    return conversations.select("conv_id", sequence, F.col("turns.size").alias("sizes"))


def _common_prefix_length(left: Column, right: Column) -> Column:
    min_turns = (F.least(F.length(left), F.length(right)) / _TURN_BYTES).cast("int")

    def turns_match(turn: Column) -> Column:
        left_digest, right_digest = (
            F.substr(side, turn * _TURN_BYTES + 1, F.lit(_TURN_BYTES))
            for side in (left, right)
        )
        return (turn < min_turns) & (left_digest == right_digest)

    return (
        F.array_position(
            F.transform(F.sequence(F.lit(0), min_turns), turns_match), False
        )
        - 1
    ).cast("int")


def _with_lcps(ranked: DataFrame, block_rows: int) -> DataFrame:
    """Add ``block``, ``lcp`` and ``next_lcp``, temporarily replicating boundary rows to adjacent blocks."""
    block_id = F.expr(f"position DIV {block_rows}")
    row_in_block = F.col("position") % block_rows
    blocks = F.array(
        block_id,
        F.when(row_in_block == 0, block_id - 1),
        F.when(row_in_block == block_rows - 1, block_id + 1),
    )
    window = Window.partitionBy("block").orderBy("position")
    replicated = ranked.withColumn("block", F.explode(F.array_compact(blocks)))
    replicated = replicated.withColumn("previous", F.lag("sequence").over(window))
    lcp = F.when(F.isnull("previous"), _NO_NEIGHBOUR).otherwise(
        _common_prefix_length(F.col("sequence"), F.col("previous"))
    )
    lcp_df = replicated.withColumn("lcp", lcp).withColumn(
        "next_lcp", F.lead("lcp", 1, _NO_NEIGHBOUR).over(window)
    )
    return lcp_df.filter(F.col("block") == block_id).drop("sequence", "previous")


def _build_node_fragments(block_minima: Broadcast, block: pa.Table) -> pa.Table:
    """Return each node's fragment (partial aggregates) for one block of sorted conversations.

    ``origin`` is the block in which the node starts, or null if the node is contained in this block. A node's first
    fragment has either its ``parent_conv_id`` or, if the parent spans blocks, the ``parent_origin``.
    """
    block = block.sort_by("position").combine_chunks()
    block_id = block["block"][0].as_py()
    offset = block["position"][0].as_py()
    ids, lcps, next_lcps = (
        block[name].to_numpy().astype(np.int64)
        for name in ("conv_id", "lcp", "next_lcp")
    )
    sizes = block["sizes"].chunk(0)
    num_rows = len(block)
    lengths = sizes.value_lengths().to_numpy().astype(np.int64)
    turn_offsets = arrays.lengths_to_offsets(lengths)[:-1]
    char_offsets = arrays.lengths_to_offsets(sizes.flatten().to_numpy())
    lcp_table = SparseTable(lcps)
    id_table = SparseTable(ids)

    def count_prefix_chars(row: np.ndarray, num_turns: np.ndarray) -> np.ndarray:
        return (
            char_offsets[turn_offsets[row] + np.maximum(num_turns, 0)]
            - char_offsets[turn_offsets[row]]
        )

    def find_interval(row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, ...]:
        start = np.maximum(lcp_table.reach_left(row + 1, depth) - 1, 0)
        stop = lcp_table.reach_right(row + 1, depth)
        spans_left = lcps[start] >= depth
        spans_right = next_lcps[stop - 1] >= depth
        origin = np.full(len(row), block_id)
        origin[spans_left] = (
            block_minima.value.reach_left(origin[spans_left], depth[spans_left]) - 1
        )
        return start, stop, origin, spans_left | spans_right

    # Candidate nodes are the prefixes that a conversation does not share with the previous one in the block.
    min_depths = np.append(0, lcps[1:] + 1)
    row = arrays.lengths_to_parent_indices(lengths - min_depths + 1)
    depth = arrays.ranges(min_depths, lengths - min_depths + 1)
    start, stop, origin, spans_blocks = find_interval(row, depth)
    parent_start, parent_stop, parent_origin, parent_spans_blocks = find_interval(
        row, np.maximum(depth - 1, 0)
    )
    is_first_fragment = lcps[start] < depth
    has_parent_ref = is_first_fragment & (depth > 0)

    # A child starts at the first member, if it has more turns, and at each later member that diverges at this depth.
    branch_keys = np.sort((lcps * num_rows + np.arange(num_rows))[lengths > lcps])
    child_counts = np.searchsorted(
        branch_keys, depth * num_rows + stop
    ) - np.searchsorted(branch_keys, depth * num_rows + start)
    leaf_cumsum = arrays.lengths_to_offsets(next_lcps < lengths)
    # Each member after the first saves the turns it shares with the previous member, from this depth on.
    shared_cumsum = arrays.lengths_to_offsets(
        count_prefix_chars(np.arange(num_rows), lcps)
    )
    reuse_start = start + is_first_fragment
    # Members that end at this node sort first, by ascending id, followed by a longer or different conversation.
    run_starts = np.append(np.flatnonzero(lengths > lcps), num_rows)
    terminal_counts = (
        run_starts[np.searchsorted(run_starts, start, "right")] - start
    ) * (lengths[start] == depth)
    terminal_ids = arrays.list_array(
        pa.array(ids[arrays.ranges(start, terminal_counts)]).cast(pa.string()),
        arrays.lengths_to_offsets(terminal_counts),
    )
    return pa.table(
        {
            "block": np.full(len(row), block_id),
            "depth": depth,
            "origin": pa.array(origin, mask=~spans_blocks),
            "conv_id": id_table.minimum(start, stop),
            "first": offset + start,
            "parent_conv_id": pa.array(
                id_table.minimum(parent_start, parent_stop),
                mask=~has_parent_ref | parent_spans_blocks,
            ),
            "parent_origin": pa.array(
                parent_origin, mask=~(has_parent_ref & parent_spans_blocks)
            ),
            "n_convs": stop - start,
            "n_children": child_counts + (is_first_fragment & (lengths[start] > depth)),
            "n_leaves": leaf_cumsum[stop] - leaf_cumsum[start],
            "saved_tokens": shared_cumsum[stop]
            - shared_cumsum[reuse_start]
            - (stop - reuse_start) * count_prefix_chars(row, depth - 1),
            "ends": pc.binary_join(terminal_ids, ","),
        }
    )


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's sorted ``ends`` fragments as a stream, since partial SHA-256 digests cannot be merged."""
    fragments = (fragment for batch in batches for fragment in batch.to_pylist())
    for (depth, origin), parts in groupby(
        fragments, lambda fragment: (fragment["depth"], fragment["origin"])
    ):
        digest = hashlib.sha256(next(parts)["ends"].encode())
        for part in parts:
            digest.update(f",{part['ends']}".encode())
        yield pa.record_batch(
            {"depth": [depth], "origin": [origin], "ends_sha256": [digest.hexdigest()]}
        )


def _merge_spanning_nodes(fragments: DataFrame) -> DataFrame:
    key_cols = ["depth", "origin"]
    min_aggs = (
        F.min(name).alias(name)
        for name in ("conv_id", "first", "parent_conv_id", "parent_origin")
    )
    nodes = fragments.groupBy(*key_cols).agg(
        *min_aggs, *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    terminal_ids = (
        fragments.filter("ends != ''")
        .select(*key_cols, "block", "ends")
        .repartition(*key_cols)
    )
    digests = terminal_ids.sortWithinPartitions(*key_cols, "block").mapInArrow(
        _digest_ends, "depth long, origin long, ends_sha256 string"
    )
    return nodes.join(digests, key_cols, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


class PrefixTrie:
    """A prefix trie built from ``turns``, with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Each node is a distinct prefix of turns, with the empty prefix at the root, and its members are the conversations
    that start with it. Turns are compared by a SHA-256 of role and text, truncated to 128 bits; a null role or text is
    treated as empty. They are ordered by ``turn``, nulls first, with ties broken by digest. A duplicate row counts as
    another turn, and rows with a null ``conv_id`` are dropped. ``conv_ids`` optionally lists additional conversations,
    which are treated as empty if they have no turns. Other columns are ignored, and empty input yields no nodes.

    Texts are read once and never shuffled. Each task holds ``block_rows`` conversations, as one number per turn. The
    block size is increased only if there would otherwise be more than 65,536 blocks.
    """

    def __init__(
        self,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        block_rows: int = 2048,
    ):
        sequences = store(_build_turn_sequences(turns, conv_ids), "conversations")
        block_rows = max(block_rows, -(-sequences.count() // _MAX_BLOCKS))
        ranked = with_row_number(
            sequences, ["sequence", "conv_id"], "position", start=0
        )
        self._sorted = store(_with_lcps(ranked, block_rows), "sorted-conversations")

    def order(self) -> DataFrame:
        """Return each ``conv_id`` with its ``position``. Serving them in this order reuses every shared prefix."""
        return self._sorted.select("conv_id", "position")

    def nodes(self) -> DataFrame:
        """Return one row per node, with ``NODE_COLUMNS`` and ``first``.

        A node is keyed by its members' minimum ``conv_id`` and its ``depth``; the root has a null ``parent_conv_id``.
        Its ``n_convs`` members occupy consecutive positions starting at ``first``. ``n_leaves`` counts the leaves in
        its subtree, which includes the node itself. ``saved_tokens`` sums, over that subtree, the code points in each
        node's last text times ``n_convs - 1``. ``ends_sha256`` hashes the ascending, comma-joined ids of the
        conversations that end at the node.
        """
        spark = self._sorted.sparkSession
        limit_arrow_batch_size(spark)
        min_lcps = dict(self._sorted.groupBy("block").agg(F.min("lcp")).collect())
        block_minima = broadcast_model(
            spark,
            SparseTable(
                np.array([min_lcps[block] for block in range(len(min_lcps))], np.int32)
            ),
        )
        fragments = self._sorted.groupBy("block").applyInArrow(
            lambda block: _build_node_fragments(block_minima, block), _FRAGMENT_SCHEMA
        )
        fragments = store(fragments, "node-fragments")
        spanning_nodes = store(
            _merge_spanning_nodes(fragments.filter("origin IS NOT NULL")),
            "spanning-nodes",
        )
        local_nodes = fragments.filter("origin IS NULL").withColumn(
            "ends_sha256", F.sha2("ends", 256)
        )
        nodes = local_nodes.select(*spanning_nodes.columns).union(spanning_nodes)

        parents = spanning_nodes.selectExpr(
            "depth + 1 AS depth", "origin AS parent_origin", "conv_id AS parent_conv_id"
        )
        unresolved_nodes = nodes.filter("parent_origin IS NOT NULL").drop(
            "parent_conv_id"
        )
        resolved_nodes = null_safe_join(
            unresolved_nodes, parents, ["depth", "parent_origin"]
        )
        return (
            nodes.filter("parent_origin IS NULL")
            .unionByName(resolved_nodes)
            .select(*NODE_COLUMNS, "first")
        )
