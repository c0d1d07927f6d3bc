from collections import Counter
from random import Random

import pytest
from pyspark import TaskContext
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ghg_ledger.llm import token_files
from ghg_ledger.llm.frames import read_table, store, resolve_tokenizer_path
from ghg_ledger.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from ghg_ledger.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import documents, make_edge_case_rows, perturb_text
from tests.support import connect_duckdb, collect_rows, get_sample_extract_path


def iter_stage_outputs(spark, docs, corpus_dir):
    for name, stage in corpus_pipeline.STAGES:
        yield (docs := store(stage(spark, docs, corpus_dir), name))


def test_each_stage_removes_expected_content_from_its_input(spark, tmp_path):
    corpus_dir = get_sample_extract_path("sf0.001")
    duck = connect_duckdb(corpus_dir)
    low_quality_ids = {
        doc_id
        for (doc_id,) in duck.sql(
            "SELECT doc_id FROM labels WHERE quality = 0"
        ).fetchall()
    }
    high_quality_texts = dict(
        duck.sql(
            "SELECT doc_id, text FROM documents JOIN labels USING (doc_id) WHERE quality = 1"
        ).fetchall()
    )
    benchmark_items = [
        text for (text,) in duck.sql("SELECT text FROM benchmark").fetchall()
    ]
    # Synthetic rows: near duplicates sharing no full line or all but one, an exact duplicate, and a benchmark leak.
    words = max(high_quality_texts.values(), key=len).split()
    original = " ".join(words[::-2][:300])
    filler_text = " ".join(words[::3][:200])
    contaminated_text = " ".join([filler_text, *benchmark_items[0].split()])
    synthetic_rows = [
        (5001, original),
        (5002, perturb_text(Random(14), original, 2)),
        (5003, contaminated_text),
    ]
    page = "\n".join(" ".join(words[::-3][i : i + 20]) for i in range(0, 200, 20))
    synthetic_rows += [(5004, page), (5005, f"{page} indeed"), (5006, page)]
    docs = read_table(spark, corpus_dir, "documents").unionByName(
        documents(spark, synthetic_rows + make_edge_case_rows()), True
    )
    for name in ("documents", "labels", "benchmark"):
        df = docs if name == "documents" else read_table(spark, corpus_dir, name)
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    *outputs, encoded_df = iter_stage_outputs(spark, docs, str(tmp_path))
    assert all(output.dtypes == docs.dtypes for output in outputs)
    filtered, line_deduped, near_deduped, decontaminated = (
        dict(collect_rows(output, "doc_id", "text")) for output in outputs
    )
    assert len(low_quality_ids & filtered.keys()) <= 0.2 * len(low_quality_ids)
    assert high_quality_texts.keys() <= filtered.keys() >= line_deduped.keys()
    retained_lines = {
        line.strip().lower()
        for text in line_deduped.values()
        for line in (text or "").split("\n")
    } | {""}
    assert all(
        line.strip().lower() in retained_lines
        for doc_id in filtered.keys() - line_deduped
        for line in filtered[doc_id].split("\n")
    )
    assert [
        [doc_id in stage for stage in (filtered, line_deduped, near_deduped)]
        for doc_id in (5004, 5005, 5006)
    ] == [
        [True, True, True],
        [True, True, False],
        [True, False, False],
    ]
    line_counts = Counter(
        line for text in line_deduped.values() for line in set((text or "").split("\n"))
    )
    assert all(
        count == 1 for line, count in line_counts.items() if len(line.strip()) >= 10
    )
    assert outputs[1].filter("n_chars != length(text)").isEmpty()
    assert (5001 in near_deduped, 5002 in line_deduped, 5002 in near_deduped) == (
        True,
        True,
        False,
    )
    contaminated_ids = {
        doc_id
        for doc_id, text in near_deduped.items()
        if any(item in (text or "") for item in benchmark_items)
    }
    assert contaminated_ids | {5003} <= near_deduped.keys() - decontaminated.keys()
    assert len(decontaminated) >= 0.95 * len(near_deduped)

    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    texts = [text or "" for (text,) in collect_rows(outputs[-1], "text")]
    assert [ids for (ids,) in collect_rows(encoded_df, "ids")] == sorted(
        tokenizer.encode(texts)
    )
    assert all(
        not filtered[doc_id]
        for doc_id, count in collect_rows(encoded_df, "doc_id", "n_tokens")
        if doc_id and not count
    )


def test_empty_corpus_passes_through_all_stages(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = read_table(spark, data_dir, name)
        (df.filter("false") if name == "documents" else df).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_resumed_run_skips_completed_stages_unless_corpus_changed(
    spark, tmp_path, monkeypatch
):
    corpus_dir = tmp_path / "corpus"
    started_stages = []
    for name in ("documents", "labels", "benchmark"):
        spark.range(0, 4, 1, 2).write.parquet(str(corpus_dir / f"{name}.parquet"))

    def run_pipeline(second_expression):
        def make_stage(expression):
            def apply(spark, docs, sf_dir):
                started_stages.append(expression)
                return docs.selectExpr(f"{expression} AS id")

            return apply

        started_stages.clear()
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [
                ("first", make_stage("id + 1")),
                ("second", make_stage(second_expression)),
            ],
        )
        return collect_rows(
            dict(
                corpus_pipeline.run_stages(
                    spark, str(corpus_dir), str(tmp_path / "work")
                )
            )["second"]
        )

    with pytest.raises(Exception, match="stopped"):
        run_pipeline("if(id < 4, id * 10, raise_error('stopped'))")
    assert (run_pipeline("id * 10"), started_stages) == (
        [(10,), (20,), (30,), (40,)],
        ["id * 10"],
    )
    assert (len(run_pipeline("id * 10")), started_stages) == (4, [])
    spark.range(4, 5).write.mode("append").parquet(
        str(corpus_dir / "documents.parquet")
    )
    assert (len(run_pipeline("id * 10")), started_stages) == (5, ["id + 1", "id * 10"])


@pytest.fixture
def flaky_documents(spark):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    docs = documents(spark, make_edge_case_rows()).select("doc_id", "text")
    return docs, docs.mapInArrow(fail_at_end_of_first_attempt, docs.schema)


def test_task_retries_do_not_create_false_duplicates_or_lose_tokens(
    spark, tmp_path, flaky_documents
):
    results = []
    for name, docs in zip(("steady", "flaky"), flaky_documents, strict=True):
        token_files.write_token_files(
            docs, str(tmp_path / name), resolve_tokenizer_path(BYTE_TOKENIZER)
        )
        tokens = collect_rows(token_files.read_token_files(spark, str(tmp_path / name)))
        results.append(
            (tokens, collect_rows(remove_repeated_spans(docs), "doc_id", "kept"))
        )
    assert results[0] == results[1]
