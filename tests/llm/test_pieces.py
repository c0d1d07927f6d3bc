"""Test encoding and decoding against the sentencepiece library."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ghg_ledger.llm.frames import resolve_tokenizer_path
from ghg_ledger.llm.pieces import PieceCodec, encode_documents, load_piece_model
from ghg_ledger.llm.queries import PIECE_MODEL
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_fuzzed_texts,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return load_piece_model(resolve_tokenizer_path(PIECE_MODEL))


def test_encoding_matches_sentencepiece_on_synthetic_and_sample_texts(
    model, library, duck
):
    rng = Random(10)
    concatenated_pieces = [
        "".join(library.id_to_piece(rng.choices(range(259, 32_000), k=6)))
        for _ in range(3000)
    ]
    character_runs = [
        f"{prefix}{character * length}x"
        for prefix in ("", "a")
        for character in " -=a"
        for length in range(70)
    ]
    texts = [*generate_fuzzed_texts(0), *concatenated_pieces, *character_runs]
    texts += [text for (text,) in duck.sql("SELECT text FROM documents").fetchall()]
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


def test_last_tokens_match_sentencepiece_for_every_prefix(model, library):
    word = "internationalisations"
    expected = [
        library.encode(word[:end], out_type=str)[-1].replace("▁", " ")
        for end in range(1, len(word) + 1)
    ]
    assert model.last_tokens(f" {word}")[2:] == expected


def test_decoding_matches_sentencepiece_on_random_ids(model, library):
    rng = Random(11)
    id_pool = [0, 1, 2, 259, 272, 28705, *(3 + byte for byte in "é 🌳▁".encode())]
    for ids in (rng.choices(id_pool, k=rng.randrange(6)) for _ in range(1500)):
        assert model.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
            library.decode(ids)
        ], ids


def test_encodes_all_edge_case_rows(spark, library):
    rows = make_edge_case_rows()
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    expected = sort_rows(
        (doc_id, len(ids), ids, library.decode(ids)) for doc_id, ids in encoded
    )
    assert (
        collect_rows(encode_documents(documents(spark, rows), model_path)) == expected
    )
    assert collect_rows(encode_documents(documents(spark, []), model_path)) == []

    codec = PieceCodec(spark, model_path)
    assert (
        spark.range(1).select(codec.decode(codec.encode(F.lit(" a 🌳")))).first()[0]
        == " a 🌳"
    )


def test_rejects_model_that_normalises_text(tmp_path):
    proto = ModelProto.FromString(
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()
    )
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="leave texts as they are"):
        load_piece_model(str(tmp_path / "other.model"))
