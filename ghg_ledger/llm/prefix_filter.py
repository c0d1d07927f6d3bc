"""Prefix filtering, which splits groups of sets without separating any similar pair (Chaudhuri et al., 2006).

Two sets with Jaccard similarity of at least ``t`` share at least that fraction of their elements. Under any global
element order, their prefixes (the first ``1 - t`` of each set, plus one element) must therefore overlap. Ordering by
ascending frequency excludes elements common to a whole group, such as a page template, so they do not connect sets.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghg_ledger.llm.components import component_members
from ghg_ledger.llm.frames import store
from ghg_ledger.operators.keyed import disable_broadcast


def _with_salted_aggregate(
    df: DataFrame, agg_func: Callable[[Column], Column], value: Column, output_col: str
) -> DataFrame:
    """Add the sum, min or max of ``value`` per ``element``, keeping rows salted throughout to avoid skew."""
    agg_expr = (
        agg_func(agg_func(value)).over(Window.partitionBy("element")).alias(output_col)
    )
    return df.join(
        disable_broadcast(df.groupBy("element", "salt").agg(agg_expr)),
        ["element", "salt"],
    )


def group_by_rare_elements(sets: DataFrame) -> DataFrame:
    """Connect nodes whose rarest elements overlap, and return each ``node`` with its new ``group``.

    ``sets`` has one row per ``group`` and ``node``, with an array of distinct ``elements`` and a ``prefix`` length.
    Only sets in the same group can match. Each new group is identified by its minimum node, and unmatched nodes are
    dropped. The cost is linear in the number of elements.
    """
    elements = sets.select(
        "group", "node", "prefix", F.explode_outer("elements").alias("element")
    )
    elements = store(
        elements.withColumn("element", F.xxhash64("group", "element")), "set-elements"
    )
    num_salts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequencies = _with_salted_aggregate(
        elements.withColumn("salt", F.pmod(F.hash("node"), num_salts)),
        F.sum,
        F.lit(1),
        "holders",
    )
    rank = F.row_number().over(
        Window.partitionBy("node", "group").orderBy("holders", "element")
    )
    rare_elements = frequencies.withColumn("rank", rank).filter(
        "rank <= prefix AND holders > 1"
    )
    postings = store(rare_elements.select("node", "element", "salt"), "rare-elements")
    return component_members(
        _with_salted_aggregate(postings, F.min, F.col("node"), "lowest").select(
            "node", "lowest"
        )
    )


def split_by_rare_elements(sets: DataFrame, threshold: float) -> DataFrame:
    """Return a finer ``group`` for each ``node`` whose ``elements`` may match another's at Jaccard ``threshold``."""
    size = F.size("elements")
    return group_by_rare_elements(
        sets.withColumn("prefix", size - F.floor(size * threshold) + 1)
    )
