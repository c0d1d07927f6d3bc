"""SentencePiece BPE encoding and decoding, using dynamic programming over a last-token table.

An Aho-Corasick automaton finds the pieces that end at each position of a word. The last token of each prefix is the
piece that is compatible with the last token before it. Backtracking through the table from the end of the word gives
the token ids. The sentencepiece package is used only to parse the model file.
"""

import re
from itertools import groupby
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ghg_ledger.llm import arrays
from ghg_ledger.llm.batches import apply_batched, returning_memory, broadcast_model
from ghg_ledger.llm.frames import sanitize_text
from ghg_ledger.llm.merges import MergeRules
from ghg_ledger.llm.segments import SegmentCache, build_byte_pair_table, look_up_pairs

_SPACE_MARK = "\u2581"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceModel:
    """A SentencePiece vocabulary, with space markers replaced by spaces, and the surface form of each token id."""

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        byte_ids: list[int],
        surfaces: list[bytes],
    ):
        self._ids = {piece: (piece_id,) for piece, (piece_id, _) in pieces.items()}
        self._byte_ids = byte_ids
        splits = (
            (p[:i], p[i:], score)
            for p, (_, score) in pieces.items()
            for i in range(1, len(p))
        )
        self._rules = MergeRules(
            {
                (a, b): -score
                for a, b, score in splits
                if all(len(part) == 1 or part in pieces for part in (a, b))
            }
        )
        self._automaton = ahocorasick.Automaton()
        for piece in pieces:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        # It is safe to split between two characters if the byte pair at their boundary occurs in no piece.
        self._separable = ~build_byte_pair_table(pieces)
        self._separable[:, 0x80:0xC0] = False
        self._memo = SegmentCache()

        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_byte = np.isin(np.arange(len(surfaces)), byte_ids)
        self._is_silent = np.array([not surface for surface in surfaces])
        space_prefixed_ids = [
            piece_id for piece, (piece_id, _) in pieces.items() if piece[0] == " "
        ]
        self._starts_with_mark = np.isin(np.arange(len(surfaces)), space_prefixed_ids)

    def last_tokens(self, word: str) -> list[str]:
        """Return the last token in the encoding of each prefix of ``word``, starting with the empty prefix."""
        table = ["", *word]
        is_compatible = self._rules.compatible
        matched_end = -1
        # Entries default to a single character, the only option when no longer piece is compatible.
        for end, piece in self._automaton.iter(word):
            if end != matched_end and is_compatible(table[end + 1 - len(piece)], piece):
                table[end + 1], matched_end = piece, end
        return table

    def _encode_word(self, word: str) -> list[int]:
        table = self.last_tokens(word)
        end = len(word)
        ids = []
        while end:
            token = table[end]
            ids += self._ids.get(token) or [
                self._byte_ids[byte] for byte in reversed(token.encode())
            ]
            end -= len(token)
        return ids[::-1]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.array(map(self._encode_word, words.to_pylist()), pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        data, offsets = arrays.flatten_bytes(texts)
        return self._memo.encode(
            data, offsets, look_up_pairs(self._separable, data), self._encode_words
        )

    def _decode_carefully(self, ids: list[int]) -> str:
        """Decode ids whose byte pieces may not be valid UTF-8, replacing each invalid byte with U+FFFD."""
        runs = (list(run) for _, run in groupby(ids, self._is_byte.__getitem__))
        parts = (
            b"".join(self._surfaces.take(run).to_pylist()).decode(
                errors="surrogateescape"
            )
            for run in runs
        )
        text = _INVALID_BYTE_PATTERN.sub("\ufffd", "".join(parts))
        first_id = next(
            (piece_id for piece_id in ids if not self._is_silent[piece_id]), None
        )
        return (
            text[1:]
            if first_id is not None and self._starts_with_mark[first_id]
            else text
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, treating null lists as empty."""
        ids = id_lists.flatten().to_numpy()
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        data, token_offsets = arrays.flatten_bytes(self._surfaces.take(ids))
        try:
            texts = arrays.binary_array(data, token_offsets[offsets]).cast(pa.string())
        except pa.ArrowInvalid:
            texts = None
        if texts is None or self._is_silent[ids].any():
            return pa.array(
                [self._decode_carefully(row or []) for row in id_lists.to_pylist()],
                pa.string(),
            )
        has_space_prefix = np.append(self._starts_with_mark[ids], False)[offsets[:-1]]
        return pc.if_else(has_space_prefix, pc.utf8_slice_codeunits(texts, 1), texts)


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback, a dummy prefix and no normalisation; raise ``ValueError`` for others."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    pieces, byte_ids, surfaces = {}, [0] * 256, []
    for piece_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL:
            piece = entry.piece.replace(_SPACE_MARK, " ")
            pieces[piece] = piece_id, entry.score
            surfaces.append(piece.encode())
        elif entry.type == piece_types.BYTE:
            byte_ids[value := int(entry.piece[1:-1], 16)] = piece_id
            surfaces.append(bytes([value]))
        else:
            surfaces.append(
                trainer.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
    requirements = {
        "be a BPE with byte fallback": trainer.model_type == TrainerSpec.BPE
        and trainer.byte_fallback,
        "leave texts as they are": not (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        ),
        "put a space mark before each text": normalizer.add_dummy_prefix
        and normalizer.escape_whitespaces,
        "treat white space as a prefix": not trainer.treat_whitespace_as_suffix,
        "have no user-defined or unused pieces": {
            p.type for p in proto.pieces
        }.isdisjoint({piece_types.USER_DEFINED, piece_types.UNUSED}),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"{path} must {' and '.join(unmet)}")
    return PieceModel(pieces, byte_ids, surfaces)


class PieceCodec:
    """Column functions for a SentencePiece model. The model file only needs to exist on the driver.

    All functions are row-wise and need no shuffle. Null texts and lists are treated as empty; an empty text has no ids.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        with returning_memory():
            self._model = broadcast_model(spark, load_piece_model(model_path))

    def encode(self, text: Column) -> Column:
        """Encode the full text as an array of token ids."""
        model = self._model
        return apply_batched(
            lambda texts: model.value.encode(texts), sanitize_text(text), "array<int>"
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text. An out-of-vocabulary id raises an error."""
        model = self._model
        return apply_batched(
            lambda id_lists: model.value.decode(id_lists), ids, "string"
        )

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the text's token ``ids`` and the text ``decoded`` from them."""
        model = self._model

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = model.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, model.value.decode(ids)], ["ids", "decoded"]
            )

        return apply_batched(
            encode_and_decode,
            sanitize_text(text),
            "struct<ids: array<int>, decoded: string>",
        )


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and the ``decoded`` text for each row of ``docs``.

    Each input row yields one output row, regardless of its id or duplicates. Other columns are ignored. ``decoded``
    differs from the text only if the text is null or contains the space marker U+2581. Empty input returns no rows.
    """
    encoded = docs.select(
        "doc_id",
        PieceCodec(docs.sparkSession, model_path)
        .round_trip(F.col("text"))
        .alias("coded"),
    )
    return encoded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.*"
    )
