"""Build the search passages and match thresholds used to detect benchmark leakage."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.llm.batches import split_batches
from ghg_ledger.llm.frames import sanitize_text
from ghg_ledger.llm.latent_space import PASSAGE_WORDS, LatentSpace, tokenize_words
from ghg_ledger.llm.word_runs import hash_ngram

UNREACHABLE_THRESHOLD = PASSAGE_WORDS + 1

_PASSAGE_SCHEMA = """item_id long, words binary, answer_hash long, answer_words long, answers_within long,
    needed_alone long, needed_with_answer long, needed_with_further_answer long"""


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for selecting candidate windows and classifying them as leaks.

    A window is a candidate if its cosine similarity to a passage is at least ``min_cosine``, or if they share an
    n-gram of ``run_words`` words (0 disables this check).

    Overlap is the length of their longest common word subsequence as a fraction of the passage length. At least
    ``least_words`` words must match, or the whole passage if it is shorter. For ``overlap_with_answer`` to apply, the
    item's full ``answer`` must appear contiguously near the window, regardless of its length. If there is no answer,
    the last ``closing_words`` words of the passage are used instead. A match must be rare enough that the probability
    of it occurring by accident anywhere in the corpus is at most ``chance``. A match of ``quoted_words`` consecutive
    passage words is always a leak.

    An item's lines and its answer are also searched for individually if they have at least ``min_line_words`` words.
    The corpus is scanned once per ``passages_per_search`` passages, which bounds the size of each broadcast.
    """

    min_cosine: float = 0.5
    run_words: int = 8
    overlap_alone: float = 0.75
    overlap_with_answer: float = 0.55
    least_words: int = 5
    closing_words: int = 4
    chance: float = 0.01
    quoted_words: int = 20
    min_line_words: int = 13
    passages_per_search: int = 20_000


def deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Return distinct ``item_id``, ``text`` and ``answer`` rows, with null or missing text as empty strings."""
    answer = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    return items.distinct()


def _split_overlapping_passages(words: np.ndarray, ngram_size: int) -> list[np.ndarray]:
    """Split ``words`` into the fewest passages such that every n-gram of ``ngram_size`` words is contained in one."""
    overlap = min(ngram_size, PASSAGE_WORDS, len(words)) - 1
    starts = np.arange(len(words) - overlap)
    chunks = np.array_split(starts, -(-len(starts) // (PASSAGE_WORDS - overlap)))
    return [words[chunk[0] : chunk[-1] + 1 + overlap] for chunk in chunks]


def _build_passage_record(
    rules: LeakRules, space: LatentSpace, passage: np.ndarray, answer: np.ndarray
) -> dict:
    """Build a record of a passage, its answer hash, and the word matches required with and without the answer."""
    num_words = len(passage)
    effective_answer = answer if len(answer) else passage[-rules.closing_words :]
    rarity_per_word = space.rarity(passage) / num_words
    min_rarity = math.log((space.passages + 1) / rules.chance)

    def compute_threshold(min_overlap: float, extra_rarity: float = 0) -> int:
        candidates = (
            n
            for n in range(min(num_words, rules.least_words), num_words + 1)
            if n / num_words >= min_overlap
        )
        # Matching n words in one specific order out of n! permutations adds log(n!) to the rarity.
        significant = (
            n
            for n in candidates
            if n * rarity_per_word + math.lgamma(n + 1) + extra_rarity >= min_rarity
        )
        return next(significant, UNREACHABLE_THRESHOLD)

    return {
        "words": passage.tobytes(),
        "answer_hash": int(hash_ngram(effective_answer).view(np.int64)),
        "answer_words": len(effective_answer),
        "answers_within": passage.tobytes().count(effective_answer.tobytes()),
        "needed_alone": compute_threshold(rules.overlap_alone),
        "needed_with_answer": compute_threshold(rules.overlap_with_answer),
        "needed_with_further_answer": compute_threshold(
            rules.overlap_with_answer, space.rarity(answer)
        ),
    }


def _split_item_batches(
    rules: LeakRules, space: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        texts, answers = (
            tokenize_words(batch[column]) for column in ("text", "answer")
        )
        items = zip(
            *(
                np.split(words.hashes(), words.bounds[1:-1])
                for words in (texts, answers)
            ),
            strict=True,
        )
        row_indices, passages = [], []
        for row_idx, (words, answer) in enumerate(items):
            if len(words) >= batch["min_words"][row_idx].as_py():
                for passage in _split_overlapping_passages(words, rules.quoted_words):
                    row_indices.append(row_idx)
                    passages.append(
                        _build_passage_record(rules, space.value, passage, answer)
                    )
        if row_indices:
            yield pa.RecordBatch.from_pylist(passages).add_column(
                0, "item_id", batch["item_id"].take(row_indices)
            )


def build_search_passages(
    items: DataFrame, space: Broadcast, rules: LeakRules
) -> DataFrame:
    """Split items, their lines and their answers into passages, dropping those that cannot yield a significant match.

    ``answers_within`` counts occurrences of the answer in the passage itself. Only an additional occurrence increases
    the rarity of a match.
    """
    parts = F.explode(F.array_append(F.split("text", "\n"), F.col("answer"))).alias(
        "part"
    )
    lines = items.select("item_id", parts, "answer").selectExpr(
        "item_id", "part", "if(part = answer, '', answer)", str(rules.min_line_words)
    )
    texts = items.withColumn("min_words", F.lit(1)).union(lines)
    passages = texts.mapInArrow(
        partial(_split_item_batches, rules, space), _PASSAGE_SCHEMA
    )
    meets_quote_length = F.length("words") >= 8 * rules.quoted_words
    return passages.filter(
        meets_quote_length
        | (
            F.least("needed_alone", "needed_with_further_answer")
            < UNREACHABLE_THRESHOLD
        )
    ).distinct()
