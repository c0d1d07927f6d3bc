"""A dataset manifest that commits to every row with a single Merkle root and provides inclusion proofs.

Each source has a Merkle tree over its rows in ascending ``doc_id`` order, so sources can be compared individually. A
top-level tree over the sources' *subroots*, ordered bytewise by source with null first, produces the *root*. For
both, :mod:`ghg_ledger.llm.merkle` stores only every few levels and recomputes the rest when building a proof.
"""

import uuid
from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.llm.frames import store
from ghg_ledger.llm.merkle import (
    PROOF_TYPE,
    MerkleForest,
    TreeShape,
    compute_root_from_proof,
)
from ghg_ledger.operators.keyed import null_safe_join, keep_first
from ghg_ledger.operators.numbering import rank_within
from ghg_ledger.sources.folders import Folder

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SUMMARY_SCHEMA = "root string, fields array<string>, fanout int, stride int"


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<UTF-8 byte count>:<value>``, or ``-`` if null."""
    values = (F.col(field).cast("string") for field in fields)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(col).cast("string"), F.lit(":"), col), F.lit("-")
        )
        for col in values
    )
    return F.sha2(F.concat(*encoded), 256)


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    tree = F.col("source").cast("string")
    doc_id = F.col("doc_id").cast("long")
    return store(
        docs.select(tree.alias("tree"), doc_id, leaf_digest(fields).alias("digest")),
        "leaves",
    )


def _assign_positions(leaves: DataFrame, *order_by: str) -> DataFrame:
    ranked = rank_within(leaves, ["tree"], order_by).withColumnRenamed(
        "group_size", "width"
    )
    return ranked.withColumn("position", F.col("position") - 1)


class Manifest:
    """A manifest written to ``folder`` by :func:`write_manifest`."""

    def __init__(self, spark: SparkSession, folder: str):
        location = Folder(spark, folder)
        self.root, self.fields, *shape = (
            spark.read.schema(_SUMMARY_SCHEMA).json((location / "summary").path).first()
        )
        self.shape = TreeShape(*shape)
        self.row_trees = MerkleForest(location / "rows", self.shape)
        self.source_tree = MerkleForest(location / "sources", self.shape)

    def subroots(self) -> DataFrame:
        """Return each ``source`` with its ``subroot``."""
        return self.row_trees.roots().toDF("source", "subroot")

    def prove(self, ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot`` and ``proof`` for all rows, or only for ``ids``.

        ``ids`` must have a ``doc_id`` column. A null id matches rows with a null id, and unknown ids are ignored.
        """
        leaves = self.row_trees.level(0).select(
            "doc_id", "tree", "position", F.col("digest").alias("leaf")
        )
        if ids is not None:
            leaves = store(
                null_safe_join(
                    leaves, ids.select("doc_id").distinct(), ["doc_id"], "left_semi"
                ),
                "leaves",
            )
        return self._with_proofs(leaves).select(
            "doc_id", F.col("tree").alias("source"), "leaf", "subroot", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Recompute the root from each row of ``docs`` and its inclusion proof, and compare it to the manifest root.

        Returns the recorded columns of :meth:`prove`, plus the recomputed ``folded_root`` and ``verified``. Each row
        is matched to the first identical recorded row, falling back to the first with the same source and id.
        Unmatched rows have no proof and fail verification. Matching on id and source is null-safe. Columns not
        covered by the manifest are ignored, and empty input returns no rows.
        """
        input_leaves = _build_leaves(docs, self.fields)
        stored_leaves = self.row_trees.level(0)
        positions = stored_leaves.groupBy("digest").agg(
            F.min("position").alias("position")
        )
        input_leaves = store(
            null_safe_join(
                input_leaves, positions, ["digest"], "left"
            ).withColumnRenamed("digest", "claimed"),
            "claims",
        )
        unchanged = input_leaves.filter("position IS NOT NULL").withColumn(
            "leaf", F.col("claimed")
        )
        first_per_id = (
            keep_first(stored_leaves, ["tree", "doc_id"], "position")
            .withColumnRenamed("digest", "leaf")
            .drop("width")
        )
        mismatched = input_leaves.filter("position IS NULL").drop("position")
        mismatched = store(
            null_safe_join(mismatched, first_per_id, ["tree", "doc_id"], "left"),
            "altered",
        )

        with_proofs = self._with_proofs(
            unchanged.unionByName(mismatched.filter("position IS NOT NULL"))
        )
        result = with_proofs.unionByName(
            mismatched.filter("position IS NULL"), allowMissingColumns=True
        )
        computed_root = compute_root_from_proof(F.col("claimed"), F.col("proof")).alias(
            "folded_root"
        )
        result = result.select(
            "doc_id",
            F.col("tree").alias("source"),
            "leaf",
            "subroot",
            "proof",
            computed_root,
        )
        return result.withColumn("verified", F.col("folded_root").eqNullSafe(self.root))

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        root_proof = self.source_tree.roots().select(
            "tree", F.array().cast(PROOF_TYPE).alias("proof")
        )
        sources = self.source_tree.level(0).select(
            "tree", "position", "source", F.col("digest").alias("subroot")
        )
        subroot_proofs = self.source_tree.with_proofs(sources, root_proof).select(
            F.col("source").alias("tree"), "subroot", "proof"
        )
        return self.row_trees.with_proofs(leaves, subroot_proofs)


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = LEAF_FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Write a manifest over the ``fields`` of ``docs`` to a new ``folder``, committed by renaming once complete.

    Every row becomes a leaf, including duplicates. A null source gets its own tree, null ids sort first, and ties on
    id are broken by leaf digest, so the root is independent of row order and partitioning. Null and empty fields hash
    differently. Other columns are ignored. The root of an empty table is the digest of the empty string. Texts are
    read once and never shuffled, and ranking is distributed across tasks, so a source can be of any size.
    """
    spark = docs.sparkSession
    staging_dir = Folder(spark, f"{folder.rstrip('/')}_pending-{uuid.uuid4().hex}")
    row_trees = MerkleForest(staging_dir / "rows", shape)
    source_tree = MerkleForest(staging_dir / "sources", shape)
    row_trees.grow(_assign_positions(_build_leaves(docs, fields), "doc_id", "digest"))
    source_tree.grow(
        _assign_positions(
            row_trees.roots().toDF("source", "digest").withColumn("tree", F.lit("")),
            "source",
        )
    )

    root = F.coalesce(F.max("digest"), F.sha2(F.lit(""), 256))
    summary = source_tree.roots().select(
        root, F.lit(list(fields)), *map(F.lit, astuple(shape))
    )
    summary.toDF("root", "fields", "fanout", "stride").write.json(
        (staging_dir / "summary").path
    )
    staging_dir.rename(Folder(spark, folder))
    return Manifest(spark, folder)
