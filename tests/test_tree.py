from ghg_ledger.operators.tree import check_tree, transitive_closure
from tests.support import collect_rows, create_table_df


def create_categories_df(spark, parent_by_code):
    rows = [
        {"codigo_ipcc": code, "codigo_padre": parent}
        for code, parent in parent_by_code.items()
    ]
    return create_table_df(spark, "dim_categorias_ipcc", rows, nivel=1)


def test_check_tree_finds_roots_orphans_and_cycles_in_deep_hierarchies(spark):
    def build_chain(prefix, first_parent):
        return {f"{prefix}0": first_parent} | {
            f"{prefix}{n}": f"{prefix}{n - 1}" for n in range(1, 21)
        }

    actual = collect_rows(
        check_tree(
            create_categories_df(
                spark,
                build_chain("r", None)
                | build_chain("o", "gone")
                | build_chain("c", "c6"),
            )
        )
    )
    expected = [(f"r{n}", "wrong_level" if n else "ok", "r0", n + 1) for n in range(21)]
    expected += [
        (f"{prefix}{n}", status, None, None)
        for prefix, status in [("o", "orphan"), ("c", "cycle")]
        for n in range(21)
    ]
    assert actual == sorted(expected)


def test_transitive_closure_stops_at_depth_three_and_on_cycles(spark):
    parent_by_code = {
        "e": "d",
        "d": "c",
        "c": "b",
        "b": "a",
        "a": None,
        "x": "y",
        "y": "x",
        "self": "self",
        "lost": "gone",
    }
    paths_df = transitive_closure(create_categories_df(spark, parent_by_code)).filter(
        "codigo_ipcc IN ('e', 'x', 'self', 'lost')"
    )
    assert {path for (path,) in collect_rows(paths_df, "camino")} == {
        "e",
        "d>e",
        "c>d>e",
        "b>c>d>e",
        "x",
        "y>x",
        "self",
        "lost",
    }
