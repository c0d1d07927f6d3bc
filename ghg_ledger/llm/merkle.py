"""Merkle trees of any size that store only every few levels.

The nodes of a stored level are grouped into aligned subtrees that extend to the next stored level. Each subtree is
one row, so its intermediate levels can be recomputed on demand with array expressions: once to find its root when
building the tree, and again to extract the siblings for a proof. Intermediate levels are never written or shuffled.

Digests are lower-case SHA-256 hex strings, and a parent is the digest of its children's concatenated hex strings.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghg_ledger.llm.frames import write_table
from ghg_ledger.operators.keyed import null_safe_join, disable_broadcast
from ghg_ledger.sources.folders import Folder

PROOF_TYPE = "array<struct<before: string, after: string>>"
"""The concatenated left and right sibling digests at each level of the path from leaf to root."""

_DIGEST_CHARS = 64
_LEVEL_PREFIX = "level-"


@dataclass(frozen=True)
class TreeShape:
    """Each node has up to ``fanout`` children, and every ``stride``-th level is stored.

    A task holds one subtree of ``fanout ** stride`` digests at a time.
    """

    fanout: int = 16
    stride: int = 3

    def __post_init__(self):
        if self.fanout < 2 or self.stride < 1:
            raise ValueError(
                "a tree needs a fanout of 2 or more and a stride of 1 or more"
            )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root by hashing ``leaf`` with the siblings at each step of ``proof``."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_siblings(proof: Column) -> Column:
    """Concatenate all sibling digests in a proof, level by level and from left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
    )


def _ancestor_position(levels: int, fanout: int) -> Column:
    """Return the position of a node's ancestor the given number of ``levels`` up."""
    return F.expr(f"position DIV {fanout**levels}")


def _slice_digests(packed: Column, start: Column, count: Column | int) -> Column:
    """Slice ``count`` digests from index ``start``. ``packed`` is binary so that offsets need no character scan."""
    return F.substr(packed, start * _DIGEST_CHARS + 1, F.lit(count) * _DIGEST_CHARS)


def _chunk_indices(packed: Column, fanout: int) -> Column:
    """Return the zero-based index of each chunk of ``fanout`` digests."""
    return F.sequence(
        F.lit(0), ((F.length(packed) - 1) / (fanout * _DIGEST_CHARS)).cast("int")
    )


def _compute_parent_digests(packed: Column, fanout: int) -> Column:
    parents = F.transform(
        _chunk_indices(packed, fanout),
        lambda i: F.sha2(_slice_digests(packed, i * fanout, fanout), 256),
    )
    return F.array_join(parents, "").cast("binary")


class MerkleForest:
    """Merkle trees that share a folder, with one table per stored level.

    Each row holds a node's ``tree``, its zero-based ``position``, the ``width`` of its level in that tree and its
    ``digest``. If a level has multiple nodes, every sibling group gets a parent, even a trailing group of one. Roots
    of shorter trees are propagated upwards unchanged, so the highest table contains all roots.
    """

    def __init__(self, folder: Folder, shape: TreeShape):
        self.folder, self.shape = folder, shape

    def stored_levels(self) -> list[int]:
        return [
            int(name.removeprefix(_LEVEL_PREFIX))
            for name in self.folder.names(_LEVEL_PREFIX)
        ]

    def level(self, level: int) -> DataFrame:
        return self.folder.spark.read.parquet(self._path(level))

    def roots(self) -> DataFrame:
        """Return each ``tree`` with the ``digest`` of its root."""
        return self.level(self.stored_levels()[-1]).select("tree", "digest")

    def grow(self, leaves: DataFrame) -> None:
        """Write ``leaves`` as level 0, including any extra columns, then build the stored levels above them."""
        nodes = write_table(leaves, self._path(0))
        level = 0
        max_width = nodes.select(F.max("width")).first()[0] or 0
        while max_width > self.shape.fanout**level:
            level += self.shape.stride
            subtree_roots = self._regenerate(self._subtrees(nodes)).select(
                "tree",
                "position",
                F.expr(
                    f"(width_0 - 1) DIV {self.shape.fanout**self.shape.stride} + 1"
                ).alias("width"),
                F.col(f"nodes_{self.shape.stride}").cast("string").alias("digest"),
            )
            nodes = write_table(subtree_roots, self._path(level))

    def with_proofs(self, leaves: DataFrame, root_proofs: DataFrame) -> DataFrame:
        """Add an inclusion ``proof`` to each leaf, identified by its ``tree`` and ``position``.

        ``root_proofs`` has one row per ``tree`` with the ``proof`` of its root, which is appended to every proof in
        that tree; its other columns are joined in too. Only subtrees above the given leaves are recomputed.
        """
        return self._prove(
            leaves,
            self.stored_levels()[:-1],
            leaves.select("tree", "position"),
            root_proofs,
        )

    def _prove(
        self,
        nodes: DataFrame,
        levels: list[int],
        positions: DataFrame,
        root_proofs: DataFrame,
    ) -> DataFrame:
        """Build proofs for ``nodes`` at ``positions`` in ``levels[0]`` by recursively proving their subtree roots."""
        if not levels:
            return null_safe_join(nodes, root_proofs, ["tree"])
        root_position = _ancestor_position(self.shape.stride, self.shape.fanout)
        subtree_roots = positions.select("tree", root_position.alias("top")).distinct()
        base_nodes = null_safe_join(
            self.level(levels[0]).withColumn("top", root_position),
            subtree_roots,
            ["tree", "top"],
            "left_semi",
        )
        subtrees = self._prove(
            self._subtrees(base_nodes),
            levels[1:],
            subtree_roots.withColumnRenamed("top", "position"),
            root_proofs,
        )
        # Siblings share all but the lowest proof step, so shuffle proofs once per sibling group rather than per leaf.
        sibling_groups = disable_broadcast(
            self._descend(self._regenerate(subtrees)).withColumnRenamed(
                "position", "run"
            )
        )
        joined = null_safe_join(
            nodes.withColumn("run", _ancestor_position(1, self.shape.fanout)),
            sibling_groups,
            ["tree", "run"],
        )
        child_index = (F.col("position") % self.shape.fanout).cast("int")
        return joined.withColumn("proof", self._longer_proof(0, child_index)).drop(
            "run", "nodes_0", "width_0"
        )

    def _path(self, level: int) -> str:
        return (self.folder / f"{_LEVEL_PREFIX}{level:03d}").path

    def _subtrees(self, nodes: DataFrame) -> DataFrame:
        """Return one row per subtree with its root ``position``, base level ``width`` and packed base digests."""
        root_position = _ancestor_position(self.shape.stride, self.shape.fanout).alias(
            "top"
        )
        ordered_digests = F.sort_array(F.collect_list(F.struct("position", "digest")))[
            "digest"
        ]
        packed = nodes.groupBy("tree", root_position, "width").agg(
            F.array_join(ordered_digests, "").cast("binary").alias("base")
        )
        return packed.withColumnRenamed("top", "position")

    def _has_several(self, level: int) -> Column:
        """Return whether the full tree has more than one node at ``level``, counted from the subtree's base."""
        return F.col("width_0") > self.shape.fanout**level

    def _regenerate(self, subtrees: DataFrame) -> DataFrame:
        """Recompute all levels of each subtree as columns ``nodes_0`` (base) to ``nodes_<stride>`` (root)."""
        subtrees = subtrees.withColumnsRenamed({"base": "nodes_0", "width": "width_0"})
        for level in range(self.shape.stride):
            children = F.col(f"nodes_{level}")
            parents = F.when(
                self._has_several(level),
                _compute_parent_digests(children, self.shape.fanout),
            ).otherwise(children)
            subtrees = subtrees.withColumn(f"nodes_{level + 1}", parents)
        return subtrees

    def _longer_proof(self, level: int, child_index: Column) -> Column:
        """Build a child's proof by prepending its siblings in ``nodes_<level>`` to its parent's proof."""
        siblings = F.col(f"nodes_{level}")
        before = _slice_digests(siblings, F.lit(0), child_index)
        after = _slice_digests(siblings, child_index + 1, self.shape.fanout)
        step = F.struct(
            before.cast("string").alias("before"), after.cast("string").alias("after")
        )
        return F.when(
            self._has_several(level), F.concat(F.array(step), "proof")
        ).otherwise(F.col("proof"))

    def _descend(self, nodes: DataFrame) -> DataFrame:
        """Extend proofs from subtree roots down to the base's parents, dropping levels once their siblings are read."""
        fanout = self.shape.fanout
        child_index = F.col("child")
        for level in reversed(range(1, self.shape.stride)):
            spans = {
                f"nodes_{lower_level}": fanout ** (level - lower_level)
                for lower_level in range(level)
            }
            child_cols = {
                name: _slice_digests(F.col(name), child_index * span, span)
                for name, span in spans.items()
            }
            child_cols |= {
                "proof": self._longer_proof(level, child_index),
                "position": F.col("position") * fanout + child_index,
            }
            nodes = nodes.withColumn(
                "child", F.explode(_chunk_indices(F.col(f"nodes_{level}"), 1))
            ).withColumns(child_cols)
        return nodes.drop(
            "child", *(f"nodes_{level + 1}" for level in range(self.shape.stride))
        )
