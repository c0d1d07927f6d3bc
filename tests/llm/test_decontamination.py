"""Tests for benchmark decontamination. The benchmark items and their paraphrases are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ghg_ledger.llm import decontamination, latent_space
from ghg_ledger.llm.decontamination import (
    LeakRules,
    contamination_report,
    drop_contaminated,
)
from ghg_ledger.llm.queries import benchmark_contamination
from ghg_ledger.sources.tables import create_literal_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    perturb_text,
)
from tests.support import collect_rows, get_sample_extract_path

SMALL_SVD_SETTINGS = latent_space.SvdSettings(terms=2048, rank=56)


def compute_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row = row.copy()
        for j, right_word in enumerate(right, 1):
            row[j] = (
                prev_row[j - 1] + 1
                if left_word == right_word
                else max(prev_row[j], row[j - 1])
            )
    return row[-1]


def test_detects_exactly_the_verbatim_items_in_sample_data(spark, data_dir, duck):
    verbatim_matches = duck.sql(
        "SELECT doc_id, item_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    )
    detected_df = benchmark_contamination(spark, data_dir).selectExpr(
        "doc_id", "explode(item_ids) AS item_id"
    )
    assert collect_rows(detected_df) == sorted(verbatim_matches.fetchall()) != []


def test_singular_values_match_full_svd(spark):
    rng = Random(5)
    topics = [generate_text(rng, 12).split() for _ in range(4)]
    texts = [" ".join(rng.choices(rng.choice(topics), k=30)) for _ in range(120)]
    settings = latent_space.SvdSettings(terms=256, rank=4, power_iterations=1)
    space = latent_space.fit_latent_space(
        [documents(spark, list(enumerate(texts)))], settings
    )

    term_ids = [
        latent_space.hash_to_term_ids(
            latent_space.tokenize_words(pa.array([text])).hashes(), 256
        )
        for text in texts
    ]
    matrix = np.array([np.bincount(row, minlength=256) for row in term_ids]) * space.idf
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True) * len(texts) ** 0.5
    assert space.singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:4], rel=0.01
    )


def test_fit_coalesces_to_one_partition_per_core_with_same_result(spark, monkeypatch):
    rng = Random(7)
    num_cores = spark.sparkContext.defaultParallelism
    docs_df = documents(
        spark, [(doc_id, generate_text(rng, 30)) for doc_id in range(400)]
    )
    baseline_space = latent_space.fit_latent_space([docs_df], SMALL_SVD_SETTINGS)
    partition_counts = []
    gram_product = latent_space._gram_product

    def gram_product_spy(weighted_dfs, *args):
        partition_counts.extend(df.rdd.getNumPartitions() for df, _ in weighted_dfs)
        return gram_product(weighted_dfs, *args)

    monkeypatch.setattr(latent_space, "_gram_product", gram_product_spy)
    repartitioned_space = latent_space.fit_latent_space(
        [docs_df.repartition(40 * num_cores)], SMALL_SVD_SETTINGS
    )
    assert partition_counts == [num_cores]
    assert repartitioned_space.passages == baseline_space.passages == 400
    assert repartitioned_space.singular_values == pytest.approx(
        baseline_space.singular_values, rel=1e-3
    )


def test_paraphrase_detection_agrees_with_brute_force(spark):
    rng = Random(6)
    items = [generate_text(rng, rng.randrange(12, 64)) for _ in range(30)]
    rows, overlaps = [], {}
    for doc_id in range(300):
        item = items[doc_id % 30]
        paraphrase = perturb_text(rng, item, rng.randrange(len(item.split()) // 2 + 2))
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randrange(90))} {paraphrase}\n{generate_text(rng, rng.randrange(90))}",
            )
        )
        overlaps[doc_id] = compute_lcs_length(item.split(), rows[-1][1].split()) / len(
            item.split()
        )
    benchmark_df = create_literal_df(
        spark, enumerate(items), "item_id long, text string"
    )
    report_df = contamination_report(
        documents(spark, rows),
        benchmark_df,
        LeakRules(passages_per_search=20),
        SMALL_SVD_SETTINGS,
    )

    detected = {
        doc_id: (item_ids, overlap)
        for doc_id, _, item_ids, overlap in collect_rows(
            report_df.filter("contaminated")
        )
    }
    assert (
        np.mean(
            [
                doc_id in detected
                for doc_id, overlap in overlaps.items()
                if overlap >= 0.75
            ]
        )
        >= 0.97
    )
    for doc_id, (item_ids, overlap) in detected.items():
        assert item_ids == [doc_id % 30] and 0.55 <= overlap <= overlaps[doc_id]


def test_drops_paraphrase_with_answer_and_keeps_edge_case_rows(spark):
    rng = Random(7)
    question = generate_text(rng, 30)
    long_item = (
        f"{generate_text(rng, 200)}\n{generate_text(rng, 14)}\n{generate_text(rng, 12)}"
    )
    paraphrase = perturb_text(rng, question, 9)
    items = [
        *[(1, question, "forty two")] * 2,
        (None, long_item, None),
        (3, None, None),
        (4, "a", ""),
    ]
    _, long_line, short_line = long_item.split("\n")
    clean_rows = [
        (1, f"{paraphrase} nobody knows"),
        (2, "forty two"),
        (3, short_line),
        *make_edge_case_rows(),
    ]
    reformatted = question.upper().replace(" ", ",\u00a0")
    contaminated_rows = [
        (1, f"{paraphrase}? It is Forty-two."),
        (None, f"“{reformatted}”"),
        (8, long_line),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            *contaminated_rows,
            (9, f"{generate_text(rng, 20_000)} {long_item}"),
        ],
    )
    benchmark_df = create_literal_df(
        spark, items, "item_id int, text string, answer string"
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, svd=SMALL_SVD_SETTINGS)
    assert clean_df.columns == docs_df.columns
    assert collect_rows(clean_df, "doc_id", "text") == sort_rows(clean_rows)


def test_flags_quotation_without_answer_only_if_long_and_contiguous(spark):
    rng = Random(8)
    items = [generate_text(rng, 32).split() for _ in range(12)]
    excerpts = [
        excerpt
        for item in items
        for excerpt in (item[:20], item[:19], [*item[:10], "aside", *item[10:20]])
    ]
    rows = [
        (doc_id, " ".join([generate_text(rng, 40), *excerpt]))
        for doc_id, excerpt in enumerate(excerpts)
    ]
    benchmark_df = create_literal_df(
        spark, enumerate(map(" ".join, items)), "item_id long, text string"
    )
    report_df = contamination_report(
        documents(spark, rows), benchmark_df, svd=SMALL_SVD_SETTINGS
    )
    assert collect_rows(report_df.filter("contaminated")) == [
        (3 * item_id, True, [item_id], 20 / 32) for item_id in range(12)
    ]


def test_detects_all_embedded_quotations_from_large_benchmark(spark):
    rng = Random(9)
    items = [generate_text(rng, rng.randrange(46, 65)).split() for _ in range(2000)]
    rows = []
    for doc_id, item in enumerate(items[:200]):
        start = rng.randrange(len(item) - 19)
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(rng, doc_id % 50),
                        *item[start : start + 20],
                        generate_text(rng, 40),
                    ]
                ),
            )
        )
    benchmark_df = create_literal_df(
        spark, enumerate(map(" ".join, items)), "item_id long, text string"
    )
    report_df = contamination_report(
        documents(spark, rows), benchmark_df, svd=SMALL_SVD_SETTINGS
    )
    assert collect_rows(report_df, "doc_id", "item_ids") == [
        (doc_id, [doc_id]) for doc_id in range(200)
    ]


def test_verbatim_matches_ignore_cosine_threshold_and_report_all_items(spark):
    rng = Random(10)
    items = [generate_text(rng, length) for length in range(8, 65)]
    shared_text = generate_text(rng, 20)
    rows = [
        (doc_id, f"{generate_text(rng, doc_id)} {item} {generate_text(rng, 9)}")
        for doc_id, item in enumerate(items)
    ]
    overlapping_items = [
        (
            item_id,
            f"{generate_text(rng, item_id - 99)} {shared_text} {generate_text(rng, 30)}",
        )
        for item_id in range(100, 110)
    ]
    benchmark_df = create_literal_df(
        spark, [*enumerate(items), *overlapping_items], "item_id long, text string"
    )
    docs_df = documents(spark, [*rows, (100, shared_text)])
    report_df = contamination_report(
        docs_df, benchmark_df, LeakRules(min_cosine=2), SMALL_SVD_SETTINGS
    )
    expected = [(doc_id, [doc_id]) for doc_id in range(len(items))]
    assert collect_rows(report_df, "doc_id", "item_ids") == [
        *expected,
        (100, list(range(100, 110))),
    ]


def test_detects_quotation_at_any_offset_in_long_item(spark):
    rng = Random(11)
    items = [generate_text(rng, length).split() for length in (65, 128, 200)]
    excerpts = [
        (item_id, words[start : start + 20])
        for item_id, words in enumerate(items)
        for start in range(len(words) - 19)
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, (_, words) in enumerate(excerpts)]
    too_short_rows = [(-1, " ".join(words[:19])) for _, words in excerpts]
    benchmark_df = create_literal_df(
        spark, enumerate(map(" ".join, items)), "item_id long, text string"
    )
    report_df = contamination_report(
        documents(spark, rows + too_short_rows), benchmark_df, svd=SMALL_SVD_SETTINGS
    )
    expected = [(doc_id, [item_id]) for doc_id, (item_id, _) in enumerate(excerpts)]
    assert (
        collect_rows(report_df.filter("contaminated"), "doc_id", "item_ids") == expected
    )


def test_matches_short_items_by_rarity_or_answer_and_reports_unsearchable_items(
    spark, caplog
):
    # These questions and answers are synthetic.
    question = "Which river runs through old Tarimo town?"
    cjk_text = "タリモの町を流れる川の名前は何ですか"
    items = [
        (1, question, "the Lusa"),
        (2, "Name three moons of Kedo", None),
        (3, f"{cjk_text}？", "ルサ川"),
    ]
    items += [
        (4, "Red or blue?", "red"),
        (5, "¿Dónde nace?", "en Viorun"),
        (6, "a", None),
        (7, None, "the Lusa"),
    ]
    contaminated_rows = [
        (1, f"Quiz: {question.upper()} Answer: The Lusa."),
        (2, "Now name three moons\nof Kedo, please"),
        (3, f"次の問題{cjk_text}と聞かれた"),
        (4, "Red, or blue? Red."),
        (5, "Dónde nace: en Viorun"),
        (6, question),
    ]
    clean_texts = [
        "the Lusa",
        "name three moons",
        "of Kedo",
        "rename three moons of Kedo",
        "Red or blue?",
        "a",
    ]
    docs_df = documents(
        spark, [*contaminated_rows, *enumerate([*clean_texts, cjk_text[:9], None], 10)]
    )
    benchmark_df = create_literal_df(
        spark, items, "item_id long, text string, answer string"
    )
    report_df = contamination_report(docs_df, benchmark_df, svd=SMALL_SVD_SETTINGS)
    expected = [
        (doc_id, True, [item_id], 1.0)
        for doc_id, item_id in enumerate([1, 2, 3, 4, 5, 1], 1)
    ]
    assert collect_rows(report_df.filter("contaminated")) == expected
    assert "2 benchmark items are not searched" in caplog.text
    assert collect_rows(
        decontamination.find_unsearchable_items(
            docs_df, benchmark_df, svd=SMALL_SVD_SETTINGS
        )
    ) == [(6,), (7,)]


def test_flags_complete_long_answers_and_edited_cjk_items_but_not_common_words(
    spark, caplog
):
    rng = Random(12)
    question = generate_text(rng, 30)
    answer = generate_text(rng, 100)
    paraphrase = perturb_text(rng, question, 11)
    cjk_text = "".join(map(chr, rng.sample(range(0x4E00, 0x5E00), 200)))
    edited_text = "".join(
        "。" if index % 7 == 3 else char for index, char in enumerate(cjk_text[:120])
    )
    items = [(1, question, answer), (2, cjk_text[:120], None), (3, "of the", None)]
    contaminated_texts = [f"{paraphrase} {answer}", f"{answer} {paraphrase}"]
    contaminated_texts += [cjk_text[:60] + cjk_text[61:], cjk_text[5:115], edited_text]
    clean_texts = [
        paraphrase,
        f"{paraphrase} {perturb_text(rng, answer, 1)}",
        cjk_text[120:],
    ]
    clean_texts += [
        f"{generate_text(rng, 40)} of the {generate_text(rng, 40)}" for _ in range(50)
    ]
    benchmark_df = create_literal_df(
        spark, items, "item_id long, text string, answer string"
    )
    # Disable standalone answer matching so that only the full-answer check can confirm the paraphrase.
    rules = LeakRules(min_line_words=1000)
    report_df = contamination_report(
        documents(spark, list(enumerate(contaminated_texts + clean_texts))),
        benchmark_df,
        rules,
        SMALL_SVD_SETTINGS,
    )
    assert collect_rows(report_df.filter("contaminated"), "doc_id", "item_ids") == list(
        enumerate([[1], [1], [2], [2], [2]])
    )
    assert "1 benchmark items are not searched" in caplog.text


def test_latent_search_alone_reaches_90_percent_paraphrase_recall_on_large_benchmark(
    spark,
):
    rng = Random(13)
    corpus = pq.read_table(f"{get_sample_extract_path('sf0.1')}/documents.parquet")[
        "text"
    ].to_pylist()
    texts = [
        words
        for words in map(str.split, corpus)
        if len(words) >= 80 and len(set(words[:80])) >= 40
    ]
    items = [words[8 : rng.randrange(23, 72)] for words in texts[:2000]]
    rows = []
    for doc_id, (item, doc_words) in enumerate(
        zip(items[:500], texts[2000:], strict=False)
    ):
        paraphrase = perturb_text(rng, " ".join(item), len(item) // 5)
        rows.append(
            (
                doc_id,
                " ".join(
                    [*doc_words[: doc_id % 70], paraphrase, *doc_words[doc_id % 70 :]]
                ),
            )
        )
        assert compute_lcs_length(item, rows[-1][1].split()[:140]) >= 0.8 * len(item)
    benchmark_df = create_literal_df(
        spark, enumerate(map(" ".join, items)), "item_id long, text string"
    )
    report_df = contamination_report(
        documents(spark, rows), benchmark_df, LeakRules(run_words=0)
    )
    assert report_df.filter("array_contains(item_ids, doc_id)").count() >= 0.9 * len(
        rows
    )


def test_empty_benchmark_reports_no_contamination(spark):
    benchmark_df = create_literal_df(spark, [], "item_id long, text string")
    report_df = contamination_report(
        documents(spark, [(1, None)]), benchmark_df, svd=SMALL_SVD_SETTINGS
    )
    assert collect_rows(report_df) == [(1, False, [], 0.0)]
