"""A word-level BPE tokenizer compiled to a deterministic finite-state transducer that emits token counts.

The transducer composes three state machines. The first lowercases characters and the second splits words. The third
consumes a word's bytes and tracks its candidate tokenizations, each consisting of the last complete token, the prefix
of the next token and the token count so far. The count common to all candidates is emitted, and states that are then
identical are merged. The state space is therefore finite, but still far too large to enumerate, so transitions are
compiled lazily on first use.
"""

import json
import sys

import numpy as np
from tokenizers import Tokenizer

from ghg_ledger.llm.merges import MergeRules

START = 0
# Surrogates never occur in valid text, so they can serve as sentinels for a special token and for the end of a text.
SPECIAL_TOKEN = "\ud800"
END_OF_TEXT = "\ud801"

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CONTRACTION_STARTS = {
    word[:end] for word in _CONTRACTIONS for end in range(1, len(word))
}
# The normalizers and pre-tokenizers that the transducer implements, as they appear in the tokenizer's JSON file.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Tokens are strings with one character per byte. This offset is added to the last byte of a word.
_END_OF_WORD = 256

_SLOT_BITS = 22
_SLOT_MASK = (1 << _SLOT_BITS) - 1
_EMITTED_BITS = 16
_CHARACTER_SHIFT = _SLOT_BITS + _EMITTED_BITS

_SPACE, _LETTER, _NUMBER, _SIGN = range(4)

Word = tuple
"""The token count to emit if the word ends now, then for each candidate: last token, next token prefix, token count."""

_INITIAL_WORD: Word = (0, "", "", 0)

State = tuple[int | None, str, Word]
"""The character class of the current word, the buffered contraction prefix, and the current word."""

_BETWEEN_WORDS_STATE: State = (None, "", _INITIAL_WORD)


def _build_byte_decoder() -> dict[int, int]:
    """Map a byte-level vocabulary's code points from U+0100 up back to bytes. Printable bytes represent themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {256 + i: byte for i, byte in enumerate(non_printable)}


class CountingTransducer:
    """Vectorized token counter over streams of NFC code points. State IDs are valid until the next ``trim``."""

    def __init__(self, path: str, max_states: int = 400_000):
        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        model = spec["model"]
        suffix = spec["model"].get("end_of_word_suffix")
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or (spec["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
            or not suffix
            or any(
                model[option]
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(token[flag] for token in spec["added_tokens"] for flag in flags)
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )
        self.special_tokens = [token["content"] for token in spec["added_tokens"]]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        byte_decoder = _build_byte_decoder()

        def decode(token: str) -> str:
            body = token.removesuffix(suffix).translate(byte_decoder)
            return sys.intern(
                body[:-1] + chr(ord(body[-1]) + _END_OF_WORD)
                if token.endswith(suffix)
                else body
            )

        ranks = {
            (decode(left), decode(right)): rank
            for rank, (left, right) in enumerate(model["merges"])
        }
        self._rules = MergeRules(ranks)
        self._tokens = {
            token: token
            for token in (
                *map(chr, range(2 * _END_OF_WORD)),
                *map(decode, model["vocab"]),
            )
        }
        self._starts = {
            token[:end]: sys.intern(token[:end])
            for token in self._tokens
            for end in range(1, len(token))
        }
        self._max_states = max_states
        self._states = [_BETWEEN_WORDS_STATE]
        self._numbers = {_BETWEEN_WORDS_STATE: START}
        self._lowered: dict[str, list[tuple[str, int]]] = {}
        self._table: np.ndarray | None = None

    def trim(self, state_id: int = START) -> int:
        """Reset the transition cache if it exceeds ``max_states`` states, and return the updated ``state_id``.

        Call this before the first step, and again after every million characters or so.
        """
        if self._table is not None and len(self._states) <= self._max_states:
            return state_id
        current_state = self._states[state_id]
        self._states = list(dict.fromkeys([_BETWEEN_WORDS_STATE, current_state]))
        self._numbers = {state: i for i, state in enumerate(self._states)}
        self._lowered.clear()
        self._table = np.full(1 << _SLOT_BITS, -1, np.int64)
        return self._numbers[current_state]

    def step(
        self, state_ids: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state ID and the number of tokens emitted for each state ID and code point."""
        code_points = code_points.astype(np.int64)
        # A slot and a code point uniquely determine the state, so a cache entry only needs the code point as its tag.
        slots = state_ids ^ (code_points * 0x9E3779B1 >> 10 & _SLOT_MASK)
        entries = self._table.take(slots)
        if len(misses := np.flatnonzero(entries >> _CHARACTER_SHIFT != code_points)):
            keys, inverse = np.unique(
                code_points[misses] << _SLOT_BITS | state_ids[misses],
                return_inverse=True,
            )
            compiled = np.array(
                [
                    self._compile(key & _SLOT_MASK, key >> _SLOT_BITS)
                    for key in keys.tolist()
                ]
            )
            entries[misses] = self._table[slots[misses]] = compiled[inverse]
        return entries >> _EMITTED_BITS & _SLOT_MASK, entries & (1 << _EMITTED_BITS) - 1

    def _compile(self, state_id: int, code_point: int) -> int:
        state = self._states[state_id]
        character = chr(code_point)
        emitted = 0
        for lowered, char_class in self._lower(character):
            state, token_count = self._read(state, lowered, char_class)
            emitted += token_count
        target_id = self._numbers.setdefault(state, len(self._states))
        if target_id == len(self._states):
            self._states.append(state)
        return (
            code_point << _CHARACTER_SHIFT
            | target_id << _EMITTED_BITS
            | emitted + (character == SPECIAL_TOKEN)
        )

    def _lower(self, character: str) -> list[tuple[str, int]]:
        """Lowercase and classify a character using the tokenizer's Unicode tables, which can differ from Python's."""
        if character not in self._lowered:
            lowered = (
                " "
                if character in (SPECIAL_TOKEN, END_OF_TEXT)
                else self._normalizer.normalize_str(character)
            )
            self._lowered[character] = [(char, self._kind(char)) for char in lowered]
        return self._lowered[character]

    def _kind(self, character: str) -> int:
        doubled_word_count = len(self._splitter.pre_tokenize_str(character * 2))
        if doubled_word_count != 1:
            return _NUMBER if doubled_word_count else _SPACE
        return (
            _LETTER
            if len(self._splitter.pre_tokenize_str("a" + character)) == 1
            else _SIGN
        )

    def _read(self, state: State, character: str, char_class: int) -> tuple[State, int]:
        """Advance the word splitter by one lowercased character."""
        word_class, buffered, word = state
        if char_class == word_class:
            word, emitted = self._extend(word, character)
            return (char_class, "", word), emitted
        flushed, candidate = word[0], buffered + character
        if candidate in _CONTRACTION_STARTS:
            return (None, candidate, _INITIAL_WORD), flushed
        if candidate in _CONTRACTIONS:
            return _BETWEEN_WORDS_STATE, self._count(candidate)
        if buffered:
            # Not a contraction: a lone apostrophe starts a punctuation run; a letter buffered after it starts a word.
            rest, rest_class, flushed = (
                (buffered[1:], _LETTER, self._count("'"))
                if buffered[1:]
                else (buffered, _SIGN, 0)
            )
            word, emitted = self._extend(_INITIAL_WORD, rest)
            state, next_emitted = self._read(
                (rest_class, "", word), character, char_class
            )
            return state, flushed + emitted + next_emitted
        if char_class in (_SPACE, _NUMBER):
            return _BETWEEN_WORDS_STATE, flushed + (
                self._count(character) if char_class == _NUMBER else 0
            )
        word, emitted = self._extend(_INITIAL_WORD, character)
        return (char_class, "", word), flushed + emitted

    def _count(self, whole_word: str) -> int:
        word, emitted = self._extend(_INITIAL_WORD, whole_word)
        return emitted + word[0]

    def _extend(self, word: Word, characters: str) -> tuple[Word, int]:
        """Consume the bytes of ``characters`` and return the updated word state and the number of tokens emitted."""
        tokens = self._tokens
        prefixes = self._starts
        compatible = self._rules.compatible
        emitted = 0
        for byte in characters.encode():
            inner_symbol = chr(byte)
            final_symbol = chr(byte + _END_OF_WORD)
            candidates = []
            completed = None
            final_count = None
            for i in range(1, len(word), 3):
                last_token, prefix, count = word[i : i + 3]
                if next_prefix := prefixes.get(prefix + inner_symbol):
                    candidates += last_token, next_prefix, count
                if (
                    not completed
                    and (token := tokens.get(prefix + inner_symbol))
                    and compatible(last_token, token)
                ):
                    completed = token, "", count + 1
                if (
                    not final_count
                    and (token := tokens.get(prefix + final_symbol))
                    and compatible(last_token, token)
                ):
                    final_count = count + 1
            fields = [final_count, *candidates, *completed]
            if min_count := min(fields[::3]):
                fields[::3] = [count - min_count for count in fields[::3]]
            word, emitted = tuple(fields), emitted + min_count
        return word, emitted
