"""Test the Merkle manifest against fully materialized reference trees."""

import hashlib
from collections import defaultdict

import pytest

from ghg_ledger.llm.manifest import Manifest, write_manifest
from ghg_ledger.llm.merkle import TreeShape
from ghg_ledger.sources.tables import create_literal_df
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, sort_rows, make_edge_case_rows
from tests.support import get_physical_plan, collect_rows

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_merkle_tree(leaves, fanout):
    """Return the root hash and the inclusion proof for each leaf."""
    level, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(level) > 1:
        for proof, position in zip(proofs, positions, strict=True):
            start = position - position % fanout
            proof.append(
                {
                    "before": "".join(level[start:position]),
                    "after": "".join(level[position + 1 : start + fanout]),
                }
            )
        level = [
            digest(*level[start : start + fanout])
            for start in range(0, len(level), fanout)
        ]
        positions = [position // fanout for position in positions]
    return level[0], proofs


def compute_reference_proofs(rows, fanout=16):
    """Return the root hash and a ``(doc_id, source, leaf, subroot, proof)`` tuple for each row."""
    by_source = defaultdict(list)
    for source, doc_id, leaf in sort_rows(
        (row[1], row[0], leaf_of(row)) for row in rows
    ):
        by_source[source].append((doc_id, leaf))
    trees = {
        source: build_reference_merkle_tree([leaf for _, leaf in leaves], fanout)
        for source, leaves in by_source.items()
    }
    root, subroot_proofs = build_reference_merkle_tree(
        [subroot for subroot, _ in trees.values()], fanout
    )
    return root, [
        (doc_id, source, leaf, subroot, proof + subroot_proof)
        for (source, (subroot, proofs)), subroot_proof in zip(
            trees.items(), subroot_proofs, strict=True
        )
        for (doc_id, leaf), proof in zip(by_source[source], proofs, strict=True)
    ]


def fold(leaf, proof):
    for step in proof:
        leaf = digest(step["before"], leaf, step["after"])
    return leaf


def table(spark, rows):
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in (
            *CONFLICTING_COLUMN_NAMES,
            "tree",
            "position",
            "width",
            "proof",
            "leaf",
        )
    ]
    return (
        create_literal_df(spark, rows, DOCUMENT_SCHEMA)
        .coalesce(3)
        .selectExpr("*", *extra_columns)
    )


def collect_sorted_rows(df):
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=repr)


@pytest.fixture(scope="module")
def dataset():
    """Return rows for sources of varied sizes, followed by edge-case rows.

    The sizes cover a single row, one full sibling group, a full group plus one, and a skewed source with most rows.
    """
    sizes = {None: 17, "": 1, "Z": 16, "a": 3, "é": 9, "￿": 2, "🌳": 28, "hot": 260}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (7 * n % 1009 - 50, source, "es" if n % 4 else None, n, f"text {n}")
        for n, source in enumerate(sources)
    ]
    return rows + [
        (doc_id, "odd", "-", None, text) for doc_id, text in make_edge_case_rows(2000)
    ]


@pytest.fixture(scope="module")
def manifest(spark, dataset, tmp_path_factory):
    manifest_dir = str(tmp_path_factory.mktemp("dataset") / "manifest")
    write_manifest(
        table(spark, dataset[::-1]), manifest_dir, shape=TreeShape(fanout=3, stride=2)
    )
    return Manifest(spark, manifest_dir)


def test_proofs_from_stored_levels_match_full_tree(dataset, manifest):
    root, expected = compute_reference_proofs(dataset, fanout=3)
    assert manifest.root == root
    assert manifest.row_trees.stored_levels() == [0, 2, 4, 6]
    assert collect_sorted_rows(manifest.prove()) == sorted(expected, key=repr)
    assert set(collect_rows(manifest.subroots())) == {
        (source, subroot) for _, source, _, subroot, _ in expected
    }


def test_proves_selected_ids_without_python_workers(spark, dataset, manifest):
    proofs_df = manifest.prove(
        create_literal_df(
            spark, [(-50,), (-50,), (2**62,), (None,), (10**9,)], "doc_id long"
        )
    )
    expected = [
        row
        for row in compute_reference_proofs(dataset, fanout=3)[1]
        if row[0] in (-50, 2**62, None)
    ]
    assert collect_sorted_rows(proofs_df) == sorted(expected, key=repr)
    assert "Python" not in get_physical_plan(
        proofs_df
    ) and "Arrow" not in get_physical_plan(proofs_df)


def test_only_unmodified_rows_pass_verification(spark, dataset, manifest):
    # Deliberate tampering: changed text, null replaced by "", a shifted field boundary, and changed text for a null ID.
    tampered_rows = [
        (*dataset[100][:4], "Text 100"),
        (*dataset[4][:2], "", 4, "text 4"),
        (*dataset[17][:3], 1, "7text 17"),
    ]
    tampered_rows.append((None, "odd", "-", None, "another text"))
    unknown_rows = [
        (10**9, "hot", "es", 1, "x"),
        (dataset[1][0], "new", *dataset[1][2:]),
    ]
    results = collect_sorted_rows(
        manifest.verify(table(spark, dataset + tampered_rows + unknown_rows))
    )

    assert sorted(row[2] for row in results if row[6]) == sorted(map(leaf_of, dataset))
    failures = {row[:2]: row for row in results if not row[6]}
    assert failures.keys() == {row[:2] for row in tampered_rows + unknown_rows}
    for row in tampered_rows:
        *_, leaf, _, proof, computed_root, _ = failures[row[:2]]
        assert (fold(leaf, proof), computed_root) == (
            manifest.root,
            fold(leaf_of(row), proof),
        )
    assert all(failures[row[:2]][2:6] == (None,) * 4 for row in unknown_rows)


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_empty_and_single_row_manifests(spark, tmp_path, rows):
    manifest = write_manifest(table(spark, rows), str(tmp_path / "manifest"))
    assert manifest.root == (digest("-----") if rows else digest())
    assert collect_sorted_rows(
        manifest.verify(table(spark, rows)).select("proof", "verified")
    ) == [([], True)] * len(rows)
