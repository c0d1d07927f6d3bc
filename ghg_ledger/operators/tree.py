"""Operators for the category tree, stored as an adjacency list that may contain orphans or cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.execution import checkpoint_to_shared_dir
from ghg_ledger.operators.keyed import null_safe_join, keep_first, disable_broadcast

MAX_DEPTH = 4


def _deduplicate_by_code(categories: DataFrame) -> DataFrame:
    return keep_first(categories, ["codigo_ipcc"], "categoria_id")


def with_lineage(categories: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Add ``linaje``: the codes of a category and its ancestors, nearest first, up to ``max_depth`` entries.

    Traversal stops early at a null or unknown parent, or when it detects a cycle.
    """
    edges = _deduplicate_by_code(categories).selectExpr(
        "codigo_ipcc AS _next", "struct(codigo_padre) AS _link"
    )
    paths = categories.withColumns(
        {"linaje": F.array("codigo_ipcc"), "_next": F.col("codigo_padre")}
    )
    can_extend = F.expr("_link IS NOT NULL AND NOT array_contains(linaje, _next)")
    step_exprs = {
        "linaje": F.when(can_extend, F.expr("array_append(linaje, _next)")).otherwise(
            F.col("linaje")
        ),
        "_next": F.when(can_extend, F.col("_link.codigo_padre")),
    }
    for _ in range(max_depth - 1):
        paths = (
            null_safe_join(paths, edges, ["_next"], "left")
            .withColumns(step_exprs)
            .drop("_link")
        )
    return paths.drop("_next")


def transitive_closure(categories: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Pair each category with itself and every ancestor, including the distance and path between them."""
    pairs = with_lineage(categories).select(
        "*", F.posexplode("linaje").alias("distancia", "ancestro")
    )
    path_expr = "array_join(reverse(slice(linaje, 1, distancia + 1)), '>') AS camino"
    return pairs.selectExpr(
        "codigo_ipcc", "ancestro", "distancia", path_expr, *passthrough_cols
    )


def _pointer_jumping_step(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the current path of its ``next`` category."""
    next_paths = paths.selectExpr(
        "codigo_ipcc AS next", "struct(top, depth, next) AS onward"
    )
    extended = null_safe_join(
        paths.filter("next IS NOT NULL"), next_paths, ["next"], "left"
    ).selectExpr(
        "codigo_ipcc",
        "nivel",
        "onward.top",
        "depth + onward.depth AS depth",
        "onward.next",
    )
    return paths.filter("next IS NULL").unionByName(extended)


def check_tree(categories: DataFrame) -> DataFrame:
    """Resolve each category's root and depth, flagging cycles, orphans and levels that do not match the depth.

    Pointer jumping doubles the path length on each iteration, so a chain of n edges takes about log2(n)
    joins. If an iteration resolves no paths, all remaining paths lead into a cycle.
    """
    paths = _deduplicate_by_code(categories).selectExpr(
        "codigo_ipcc",
        "nivel",
        "codigo_ipcc AS top",
        "1L AS depth",
        "codigo_padre AS next",
    )
    unresolved_count = None
    while True:
        paths = checkpoint_to_shared_dir(_pointer_jumping_step(paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter("next IS NOT NULL").count()
        if unresolved_count in (0, previous_count):
            break
    return paths.selectExpr(
        "codigo_ipcc",
        """CASE WHEN next IS NOT NULL THEN 'cycle'
                WHEN top IS NULL THEN 'orphan'
                WHEN depth = nivel THEN 'ok'
                ELSE 'wrong_level' END AS estado""",
        "if(next IS NULL, top, NULL) AS raiz",
        "if(next IS NULL, int(depth), NULL) AS profundidad",
    )


def roll_up(totals: DataFrame, categories: DataFrame) -> DataFrame:
    """Roll up national totals to their own category and its ancestors, excluding emission factors."""
    additive = totals.filter("valor IS NOT NULL AND tipo_dato != 'factor_emision'")
    joined = disable_broadcast(additive).join(
        with_lineage(categories).select("categoria_id", "linaje"), "categoria_id"
    )
    contributions = joined.select(
        "*", F.posexplode("linaje").alias("distancia", "codigo_ipcc")
    )
    return contributions.groupBy(
        "version_id", "anho", "codigo_ipcc", "tipo_dato", "unidad"
    ).agg(
        F.sum("valor").alias("total"),
        F.count("*").alias("categorias"),
        F.expr("sum(valor) FILTER (WHERE distancia = 0) AS valor_propio"),
    )
