import re
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from ghg_ledger.llm.line_dedup import (
    LineIndex,
    Run,
    drop_repeated_lines,
    repeated_line_report,
)
from ghg_ledger.llm.queries import REPEATED_LINE_REMOVAL_SQL, repeated_line_removal
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows
from tests.support import assert_same_rows, get_physical_plan, collect_rows

LINES = [
    "a line of text",
    " A LINE of text\r",
    "\x0ba line of text\x0c",
    "a  line of text",
    "ninechars",
    "ten chars!",
]
LINES += [
    "",
    "éééééééééé",
    "ÉÉÉÉÉÉÉÉÉÉ",
    "É and Capitals",
    "É AND capitals",
    "🌳" * 9,
    "\u00a0a line of text",
]


def reference_deduplicate_lines(rows):
    first_doc_ids = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), text and "\n".join(
            retained_lines
        )


def generate_random_rows(seed, doc_ids):
    rng = Random(seed)
    line_pool = LINES + [f"numbered line {number}" for number in range(40)]
    return [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randrange(1, 9))))
        for doc_id in doc_ids
    ]


def test_line_dedup_matches_sql_without_python_udfs(spark, data_dir, duck):
    result_df = repeated_line_removal(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", get_physical_plan(result_df)
    )
    assert_same_rows(result_df, duck.sql(REPEATED_LINE_REMOVAL_SQL).to_arrow_table())


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_line_in_lowest_doc_id_for_any_batch_count(spark, batches):
    rows = [
        *generate_random_rows(12, [*range(60), 3, 3, None, None]),
        *make_edge_case_rows(),
        (70, "\n".join(LINES * 3000)),
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
    report_df = repeated_line_report(documents(spark, rows[::-1]), batches=batches)
    assert collect_rows(report_df) == sort_rows(reference_deduplicate_lines(rows))


def test_reopened_index_compacts_runs_and_adds_batches_idempotently(spark, tmp_path):
    batches = [
        generate_random_rows(batch_id, range(90 - 10 * batch_id, 95 - 10 * batch_id))
        for batch_id in range(4)
    ]
    expected = {
        doc_id: text
        for doc_id, *_, text in reference_deduplicate_lines(sum(batches, []))
    }
    for batch_id in (0, 1, 2, 1, 3):
        index = LineIndex(spark, str(tmp_path / "it's an index"), buckets=2, fanout=2)
        deduplicated_df = index.add(documents(spark, batches[batch_id]), batch_id)
        assert collect_rows(deduplicated_df, "doc_id", "text") == [
            (doc_id, expected[doc_id]) for doc_id, _ in batches[batch_id]
        ]
    assert index.runs() == [Run(0, 2), Run(2, 3), Run(3, 4)]
    with pytest.raises(ValueError, match="batch 4 must come"):
        index.add(documents(spark, []), 6)


def test_batch_join_does_not_shuffle_or_sort_existing_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), buckets=2)
    plans = []
    original_save_as_table = DataFrameWriter.saveAsTable

    def capture_plan(writer, table_name):
        plans.append(get_physical_plan(writer._df))
        original_save_as_table(writer, table_name)

    with patch.object(DataFrameWriter, "saveAsTable", capture_plan):
        for batch_id in range(2):
            index.add(
                documents(spark, generate_random_rows(batch_id, range(9))), batch_id
            )
    assert [
        plans[-1].count(operator)
        for operator in ("SortMergeJoin", "Exchange", "Sort [")
    ] == [1, 1, 1]


def test_empty_input_preserves_columns(spark):
    docs = documents(spark, [])
    assert_same_rows(drop_repeated_lines(docs), docs)
