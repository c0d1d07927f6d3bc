"""Test prefix filtering, which splits groups of sets by their rare elements."""

from ghg_ledger.llm.prefix_filter import split_by_rare_elements
from ghg_ledger.sources.tables import create_literal_df
from tests.support import collect_rows


def test_ignores_frequent_elements_and_groups_sets_at_similarity_threshold(spark):
    template = list(range(70))
    dissimilar_rows = [
        (1, node, [*template, *range(100 * node, 100 * node + 30)])
        for node in range(1, 30)
    ]
    # This subset has exactly 80 of the 100 elements, and the 20 it omits are the rarest.
    subset_row = (1, 40, dissimilar_rows[4][2][:80])
    cross_group_duplicate = (2, 50, dissimilar_rows[0][2])
    singleton_rows = [(3, 60, [7]), (3, 61, [7]), (3, 62, [8])]
    rows = [*dissimilar_rows, subset_row, cross_group_duplicate, *singleton_rows]
    sets_df = create_literal_df(
        spark, rows, "group long, node long, elements array<long>"
    )
    assert collect_rows(split_by_rare_elements(sets_df, 0.8)) == [
        (5, 5),
        (5, 40),
        (60, 60),
        (60, 61),
    ]
