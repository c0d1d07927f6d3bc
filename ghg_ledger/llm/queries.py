"""Queries that run each operator on a whole corpus directory, as functions of ``(spark, data_dir)``.

A corpus directory contains ``documents.parquet``, plus ``labels.parquet`` and ``benchmark.parquet`` where needed.
The results have one row per document, with digests in place of long outputs, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.execution import new_scratch_path, repartition_if_small
from ghg_ledger.llm import (
    decontamination,
    line_dedup,
    pieces,
    quality,
    repeated_spans,
    sharding,
    token_files,
)
from ghg_ledger.llm.frames import read_table, resolve_tokenizer_path
from ghg_ledger.llm.jaccard_join import JaccardJoin
from ghg_ledger.llm.near_duplicates import near_duplicate_components
from ghg_ledger.llm.shingles import Similarity
from ghg_ledger.llm.token_counts import count_tokens

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
CONTEXT_TOKENS = 2048
PASSAGE_WORDS = 51


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _is_held_out() -> Column:
    """Flag the third of the ids that is held out from training to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier to the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.train_quality_model(_read_documents(spark, data_dir), labels)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on word bigrams, and flag the one to keep per group."""
    return near_duplicate_components(
        repartition_if_small(_read_documents(spark, data_dir)),
        Similarity(shingle_words=2),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 equally weighted shards, and report its shard if a 41st were added."""
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(_text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(_text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = sharding.rendezvous_shard(F.col("doc_id"), [1] * (SHARDS + 1))
    return sharding.assign_shards(records, [1] * SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files in the shared directory, read them back, and checksum each document."""
    output_dir = new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        _read_documents(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, and flag the documents held out from training."""
    scored_docs = quality.score_documents(
        repartition_if_small(_read_documents(spark, data_dir)),
        fit_quality_model(spark, data_dir),
    )
    return scored_docs.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        repartition_if_small(_read_documents(spark, data_dir)), benchmark
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings, and report removal counts and the remaining text per document.

    ``n_bytes`` is the original size. In the remaining ``text``, a character split by a removal becomes U+FFFD.
    ``has_repeated_passage`` flags documents with a repeat of over 50 words, even one too short to be removed.
    """
    deduplicated_docs = repeated_spans.remove_repeated_spans(
        repartition_if_small(_read_documents(spark, data_dir)),
        passage_words=PASSAGE_WORDS,
    )
    return deduplicated_docs.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") > 0).alias("has_repeats"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
        "has_repeated_passage",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the SentencePiece model, and hash the token ids and decoded text."""
    encoded_docs = pieces.encode_documents(
        repartition_if_small(_read_documents(spark, data_dir)),
        resolve_tokenizer_path(PIECE_MODEL),
    )
    ids_csv = F.btrim(F.to_json("ids"), F.lit("[]"))
    return encoded_docs.select(
        "doc_id",
        "n_tokens",
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each repeated line only in its first document; report line counts and a digest of the remaining text."""
    report = line_dedup.repeated_line_report(_read_documents(spark, data_dir))
    return report.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(_text_or_empty(), 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, and flag documents that exceed a 2,048-token context window."""
    token_counts = count_tokens(
        repartition_if_small(_read_documents(spark, data_dir)),
        resolve_tokenizer_path(WORD_TOKENIZER),
    )
    n_bytes = F.octet_length(_text_or_empty()).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact connected components of documents with at least 80% Jaccard similarity on five-word shingles."""
    return JaccardJoin(
        repartition_if_small(_read_documents(spark, data_dir))
    ).components()


SIMILAR_DOCUMENT_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^ \t-\r]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(1, n_words - 4)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS member FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

REPEATED_LINE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row_id, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY row_id, doc_id
"""
