"""Queries on the category hierarchy and the bridge that maps categories to reporting variables."""

from pyspark.sql import DataFrame, SparkSession

from ghg_ledger.operators import bridge, tree
from ghg_ledger.operators.activity import national_totals
from ghg_ledger.operators.versions import active_version, filter_by_version
from ghg_ledger.sources.tables import read_table, read_tables
from ghg_ledger.table_names import ACTIVITY, CATEGORIES, VARIABLES, VERSIONS


def category_tree_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree's transitive closure: every category-ancestor pair with its distance and path."""
    return tree.transitive_closure(read_table(spark, data_dir, CATEGORIES))


def category_tree_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every category is connected to a root and that its depth matches its declared level."""
    return tree.check_tree(read_table(spark, data_dir, CATEGORIES))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up national activity and emission totals through the category tree."""
    facts, categories = read_tables(spark, data_dir, ACTIVITY, CATEGORIES)
    return tree.roll_up(national_totals(facts), categories)


def bridge_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (code, measure, gas) keys that match more than one stored variable."""
    return bridge.find_key_collisions(read_table(spark, data_dir, VARIABLES))


def bridge_to_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each national total in the active version to its reporting variable."""
    facts, versions = read_tables(spark, data_dir, ACTIVITY, VERSIONS)
    active_facts = filter_by_version(facts, active_version(versions))
    return bridge.map_totals_to_variables(
        active_facts, *read_tables(spark, data_dir, CATEGORIES, VARIABLES)
    ).drop("variable_etf_id")


def bridge_nearest_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest level of the tree at which each category's emissions can be reported."""
    return bridge.find_nearest_reporting_level(
        *read_tables(spark, data_dir, CATEGORIES, VARIABLES)
    )
