"""Text operators against the installed libraries, exact round trips, and their results for odd rows."""

from __future__ import annotations

import base64
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from strata.llm import byte_convolution, licence_rules, pseudonyms, recurrent_toxicity, token_trees
from strata.llm.exact_dedup import without_exact_duplicates
from strata.llm.piece_transducer import PieceTransducer, default_model, encode_pieces

SCHEMA = "doc_id long, text string, score string, digest string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def random_text(rng: random.Random, letters: str, most: int) -> str:
    return "".join(rng.choice(letters) for _ in range(rng.randrange(most)))


def test_pieces_equal_the_library_and_decode_to_the_text():
    transducer, library, rng = PieceTransducer(default_model()), SentencePieceProcessor(model_file=default_model()), random.Random(1)
    texts = [random_text(rng, "ab  cd\n\teéthing①日語#<>/01😀_-", 60) for _ in range(2000)] + ["", " ", "a" * 3000, " " * 70 + "x"]
    for text in texts:
        ids = transducer.encode(text)
        assert ids == library.encode(text)
        assert transducer.decode(ids) == text


def test_token_trees_follow_edits():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    encoding = tiktoken.Encoding("test", pat_str=token_trees.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    for _ in range(200):
        text = random_text(rng, "ab1 \n\t'é.the ", 2000)
        tree = token_trees.TokenTree(text, lambda t: len(encoding.encode_ordinary(t)))
        for _ in range(4):
            start = rng.randrange(len(text) + 1)
            end, new = min(len(text), start + rng.choice([0, 1, 9, 700])), random_text(rng, "ab \n'", 300)
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.text() == text
            assert tree.total == len(encoding.encode_ordinary(text))


def test_licence_notices_and_texts():
    found = [name for name, _, _ in licence_rules.licences("Hello.\nReleased under the MIT License. LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!\nA licensed trade.")]
    assert found == ["MIT", "CC-BY-NC-4.0"]
    full = ". ".join(licence_rules.TEXTS[s] for s in licence_rules.RULES["BSD-3-Clause"])
    assert [name for name, _, _ in licence_rules.licences(full)] == ["BSD-3-Clause"]


@pytest.mark.parametrize(
    ("kind", "value", "form"),
    [  # all invented for this test
        ("card", "4111 1111 1111 1111", r"\d{4} \d{4} \d{4} \d{4}"),
        ("iban", "DE89 3704 0044 0532 0130 00", r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d"),
        ("date", "2024-02-29", r"(19|20)\d\d-\d\d-\d\d"),
        ("phone", "+1 (555) 555-0100", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
        ("email", "ann.b1@mail.example.com", r"[a-z]{3}\.[a-z]\d@[a-z]{4}\.[a-z]{7}\.com"),
    ],
)
def test_pseudonyms_keep_format_and_validity(kind, value, form):
    new = pseudonyms.pseudonym(kind, value, b"key")
    assert new != value and re.fullmatch(form, new)
    assert pseudonyms.pseudonym(kind, new, b"key") is not None


def test_permutation_is_one_to_one():
    drawn = {tuple(pseudonyms.permute([a, b, c], [10, 26, 10], b"key", "x")) for a in range(10) for b in range(26) for c in range(10)}
    assert len(drawn) == 2600


def test_classifiers_learn_invented_labels():
    rng = random.Random(5)
    plain = [" ".join(rng.choice(["the", "of", "tree", "and", "house"]) for _ in range(60)) for _ in range(160)]
    labels = [k % 2 for k in range(160)]
    noisy = [t if y else t.replace(" ", "%%% ") for t, y in zip(plain, labels, strict=True)]
    network = byte_convolution.fit_network(noisy[:120], labels[:120])
    scores = [byte_convolution.probability(network, np.frombuffer(t.encode(), np.uint8)) for t in noisy[120:]]
    assert np.mean((np.array(scores) > 0.5) == labels[120:]) > 0.9
    rude = [t + " vilewort" * y for t, y in zip(plain, labels, strict=True)]
    model = recurrent_toxicity.fit_network(rude[:120], labels[:120])
    data = "".join(rude[120:]).encode()
    ends = np.cumsum([0, *(len(t.encode()) for t in rude[120:])])
    assert np.mean((recurrent_toxicity.text_scores(model, np.frombuffer(data, np.uint8), ends) > 0.5) == labels[120:]) > 0.9


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, None, "x", None), (1, "", "x", None), (None, "One two", "y", "d"), (3, "one two", None, "d"), (3, "one two", None, "d")]
    models = byte_convolution.fit_network([], []), recurrent_toxicity.fit_network([], [])
    for some in (rows, []):
        docs = spark.createDataFrame(some, SCHEMA)
        assert [r.decoded for r in encode_pieces(docs, default_model()).collect()] == [r[1] or "" for r in some]
        assert token_trees.edited_token_counts(docs, RANKS).count() == len(some)
        assert licence_rules.find_licences(docs).count() == 0
        assert [r.text for r in pseudonyms.pseudonymise(docs, b"key").collect()] == [r[1] for r in some]
        assert byte_convolution.score_quality(docs, models[0]).count() == len(some)
        assert recurrent_toxicity.score_toxicity(docs, models[1]).count() == len(some)
        kept = without_exact_duplicates(docs).collect()
        assert sorted((r.doc_id, (r.text or "").lower()) for r in kept) == ([(1, ""), (3, "one two")] if some else [])
