"""SentencePiece unigram models against the library, with vocabularies made up for these tests."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from strata.llm.piece_transducer import PieceTransducer, default_model

KIND = ModelProto.SentencePiece


def unigram_model(path, rng: random.Random, crossing: bool, **rules) -> str:
    """Random pieces with scores that are exact in binary, so that sums don't depend on their order."""
    model = ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = TrainerSpec.UNIGRAM, True
    for name, value in {"name": "identity", "add_dummy_prefix": True, "remove_extra_whitespaces": False, "escape_whitespaces": True, **rules}.items():
        setattr(model.normalizer_spec, name, value)
    pieces = [("<unk>", 0.0, KIND.UNKNOWN), ("<s>", 0.0, KIND.CONTROL), ("</s>", 0.0, KIND.CONTROL)]
    pieces += [(f"<0x{value:02X}>", 0.0, KIND.BYTE) for value in range(256)]
    texts = {"▁", "a", "b"} | {"".join(rng.choice("▁aabbcé") if crossing or not k else rng.choice("aabbcé") for k in range(rng.randrange(1, 6))) for _ in range(150)}
    pieces += [(text, -rng.randrange(8, 800) / 64 - 1, KIND.NORMAL) for text in sorted(texts)]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize(("crossing", "rules"), [(False, {}), (True, {}), (False, {"remove_extra_whitespaces": True}), (False, {"add_dummy_prefix": False})])
def test_shortest_paths_equal_the_library(tmp_path, crossing, rules):
    rng = random.Random(3)
    file = unigram_model(tmp_path / "made_up.model", rng, crossing, **rules)
    transducer, library = PieceTransducer(file), SentencePieceProcessor(model_file=file)
    for text in ["", " ", "\n", "日a", *("".join(rng.choice("aaabbbccé  \n日,") for _ in range(rng.randrange(60))) for _ in range(2000))]:
        ids = transducer.encode(text)
        assert ids == library.encode(text)
        assert transducer.decode(ids) == library.decode(ids)


def test_models_of_other_kinds_are_refused(tmp_path):
    model = ModelProto.FromString(SentencePieceProcessor(model_file=default_model()).serialized_model_proto())
    model.trainer_spec.model_type = TrainerSpec.CHAR
    (tmp_path / "characters.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="no merge or unigram model"):
        PieceTransducer(str(tmp_path / "characters.model"))
