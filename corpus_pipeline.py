"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, then tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS OUTPUT [--work FOLDER]

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with ``documents``, ``labels`` and
``benchmark``. All stages but the last preserve their input columns, including extra ones. Every stage accepts an empty
table; see the operators in ``ghg_ledger.llm`` for how null and duplicate ids are ordered.
"""

import argparse
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.execution import new_scratch_path, repartition_if_small
from ghg_ledger.llm.decontamination import drop_contaminated
from ghg_ledger.llm.frames import (
    hash_file_metadata,
    read_table,
    load_or_compute,
    resolve_tokenizer_path,
)
from ghg_ledger.llm.line_dedup import drop_repeated_lines
from ghg_ledger.llm.near_duplicates import drop_near_duplicates
from ghg_ledger.llm.pieces import encode_documents
from ghg_ledger.llm.quality import filter_by_quality
from ghg_ledger.llm.queries import PIECE_MODEL, fit_quality_model
from ghg_ledger.session import build_session
from ghg_ledger.sources.folders import Folder

_INPUT_TABLES = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a classifier trained on the corpus's labelled documents; null text is treated as empty."""
    return filter_by_quality(
        repartition_if_small(docs), fit_quality_model(spark, sf_dir)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document, drop rows emptied as a result and recompute ``n_chars``."""
    deduped_df = drop_repeated_lines(docs, keep_emptied=False)
    if "n_chars" not in docs.columns:
        return deduped_df
    char_count = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", F.coalesce(char_count, "n_chars"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (80% similarity on five-word shingles), and all rows without words.

    Line deduplication removes most of a near-duplicate, so rows are compared on both their current and original text.
    """
    return drop_near_duplicates(
        docs, originals=repartition_if_small(read_table(spark, sf_dir, "documents"))
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the corpus's benchmark; rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, SentencePiece ``ids`` and their ``decoded`` text; a null text has no ids."""
    return encode_documents(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run_stages(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> Iterator[tuple[str, DataFrame]]:
    """Run the stages on ``documents`` in order, yielding each stage's name and its Parquet output as a DataFrame.

    Outputs are written to a new path in the shared directory. If ``work_dir`` is set, they are written there instead,
    and a rerun skips stages already completed for the same input files. Use a new ``work_dir`` after changing a stage.
    """
    if work_dir:
        input_hash = hash_file_metadata(
            *(read_table(spark, sf_dir, name) for name in _INPUT_TABLES)
        )
        output_dir = Folder(spark, work_dir) / f"corpus-{input_hash}"
    else:
        output_dir = Folder(spark, new_scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        docs = load_or_compute(
            output_dir / f"{stage_number}-{name}", partial(stage, spark, docs, sf_dir)
        )
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's output from the shared directory."""
    *_, (_, encoded_df) = run_stages(spark, sf_dir)
    return encoded_df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--work",
        help="shared folder for the stages' results, from which a stopped run resumes",
    )
    args = parser.parse_args()
    for name, docs in run_stages(build_session(), args.corpus, args.work):
        print(f"{name}: {docs.count():,} documents", flush=True)
    docs.write.parquet(args.output)


if __name__ == "__main__":
    main()
