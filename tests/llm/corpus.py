"""Small test corpora. All texts are synthetic."""

from random import Random

from ghg_ledger.sources.tables import create_literal_df

# Column names the operators use internally, deliberately given the wrong type to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "digest",
    "node",
    "root",
    "group",
    "lines",
    "dropped",
    "batch",
    "place",
    "content",
    "ranges",
    "start",
    "origin",
    "partition",
    "record",
    "order",
    "shard",
    "slot",
    "score",
    "label",
    "rank",
    "ids",
    "coded",
    "n_tokens",
    "fingerprint",
    "kept",
    "count",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "a",
    "A b",
    "é",
    "e\u0301",
    "\0",
    "nul\0l here",
    "🌳 🌳🌳",
    "日本語のテキスト",
    "İstanbul ΟΔΟΣ ǅ ß ẞ",
    "it's we'll they're 'r 'l 'v' ''s x'''ll",
    "12 ½ ٣4",
    "a\u00a0 b\u2003\n c\u3000 \x85 d\x1c e",
    "<|endoftext|>",
    "x<|endoftext|>\u0338 <|startoftext|><|ENDOFTEXT|>",
    "<s></s><unk><0x41>",
    "\u2581 a\u2581\u2581b ",
    " " * 37 + "x" + " " * 18,
    "a" * 301,
    "!?" * 90,
    "\ufffd\ufeff\U0010ffff",
]


def generate_text(rng: Random, num_words: int) -> str:
    syllables = ["ta", "ri", "mo", "ne", "lu", "sa", "ke", "do", "ña", "vi", "or", "un"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(num_words)
    )


def perturb_text(rng: Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = generate_text(rng, 1) + "x"
    return " ".join(words)


def generate_fuzzed_texts(seed: int) -> list[str]:
    """Return the non-null edge-case texts plus random combinations of their characters and short substrings."""
    rng = Random(seed)
    texts = [text for text in EDGE_CASE_TEXTS if text is not None]
    substrings = sorted(
        {
            text[start : start + size]
            for text in texts
            for start in range(len(text))
            for size in (1, 2, 3, 13)
        }
    )
    return texts + [
        "".join(rng.choices(substrings + [" ", "\n", "'"] * 20, k=rng.randrange(12)))
        for _ in range(600)
    ]


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, an id with two texts, and null ids."""
    rng = Random(0)
    duplicate_text = generate_text(rng, 90)
    other_text = generate_text(rng, 90)
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 30_000)], first_id))
    return [
        *rows,
        (2**62, duplicate_text),
        (2**62, duplicate_text),
        (2**62, other_text),
        (None, generate_text(rng, 90)),
        (None, None),
        (-5, "x"),
    ]


def documents(spark, rows):
    """Return a DataFrame of ``doc_id``, ``text`` and all conflicting columns, in up to three partitions."""
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_literal_df(spark, rows, "doc_id long, text string")
        .coalesce(3)
        .selectExpr("*", *extra_columns)
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as ``collect_rows`` (nulls first)."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
