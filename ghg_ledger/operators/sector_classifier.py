"""Sector prediction from variable names, for records whose role is missing or unknown.

The model is multinomial naive Bayes over all terms, each weighted by how well it discriminates between sectors. It is
a table of weights, trained by aggregation and applied with a join, so the vocabulary size is not limited.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghg_ledger.execution import checkpoint_to_shared_dir
from ghg_ledger.functions.names import NAMELESS_PREFIX, role_sector
from ghg_ledger.functions.text import fold_name
from ghg_ledger.operators.keyed import null_safe_join
from ghg_ledger.vocabulary import SECTORS

# Chi-squared critical value at the 5% significance level for a term's distribution over five sectors.
_CHI_SQUARE_THRESHOLD = 9.49
_SMOOTHING = 0.1
# Weights are stored as integer multiples of this unit, so their sums do not depend on summation order.
_WEIGHT_UNIT = 1e-9


def _extract_terms(column: str) -> Column:
    """Tokenize a name into its distinct words and the chapter number of its category code."""
    return F.array_distinct(
        F.regexp_extract_all(
            fold_name(F.col(column)), F.lit(r"\A\[[0-9]+|\p{L}{2,}"), 0
        )
    )


def _term_weights(examples: DataFrame, class_counts: Mapping[str, int]) -> DataFrame:
    """Return each term's log-likelihood, one column per sector, with shrinkage based on its chi-squared statistic.

    A term at the significance threshold gets half weight. Noise terms such as units and gases get almost none.
    """
    occurrences = examples.select("sector", F.explode("terms").alias("term"))
    term_counts = occurrences.groupBy("term").agg(
        *(
            F.count_if(F.col("sector") == sector).alias(sector)
            for sector in class_counts
        )
    )
    expected = {
        sector: sum(map(F.col, class_counts)) * (count / sum(class_counts.values()))
        for sector, count in class_counts.items()
    }
    term_counts = checkpoint_to_shared_dir(
        term_counts.withColumn(
            "score", sum((F.col(sector) - n) ** 2 / n for sector, n in expected.items())
        )
    )
    vocab_size, *totals = term_counts.agg(
        F.count("*"), *map(F.sum, class_counts)
    ).first()
    shrinkage_factor = F.col("score") ** 2 / (
        F.col("score") ** 2 + _CHI_SQUARE_THRESHOLD**2
    )
    weights = {
        sector: (
            shrinkage_factor
            * F.log((F.col(sector) + _SMOOTHING) / (total + vocab_size * _SMOOTHING))
            / _WEIGHT_UNIT
        ).cast("long")
        for sector, total in zip(class_counts, totals, strict=True)
    }
    return term_counts.withColumns(weights).drop("score")


def predict_sectors(variables: DataFrame, records: DataFrame) -> DataFrame:
    """Train on the stored ``variables`` and predict a sector for each record that has a name.

    Returns ``orden``, the sector that the record's role declares, if any, and the prediction, which
    depends only on the name.
    """
    labelled = variables.filter(
        F.col("sector").isin(*SECTORS)
        & ~F.col("nombre_completo").startswith(NAMELESS_PREFIX)
    )
    examples = checkpoint_to_shared_dir(
        labelled.select("sector", _extract_terms("nombre_completo").alias("terms"))
    ).filter("size(terms) > 0")
    class_counts = dict(sorted(examples.groupBy("sector").count().collect()))
    if not class_counts:
        raise ValueError(
            "the stored catalogue has no named variable of a known sector to learn from"
        )

    declared_sector = role_sector(F.col("role_node_uid")).alias("sector_declarado")
    record_terms = records.filter("name != ''").select(
        "orden", declared_sector, F.explode_outer(_extract_terms("name")).alias("term")
    )
    scores = (
        F.struct(
            (F.zeroifnull(F.sum(sector)) + int(math.log(count) / _WEIGHT_UNIT)).alias(
                "score"
            ),
            F.lit(sector).alias("sector"),
        )
        for sector, count in class_counts.items()
    )
    weighted_terms = null_safe_join(
        record_terms, _term_weights(examples, class_counts), ["term"], "left"
    )
    prediction = F.array_max(F.array(*scores))["sector"]
    return weighted_terms.groupBy("orden", "sector_declarado").agg(
        prediction.alias("sector_propuesto")
    )
