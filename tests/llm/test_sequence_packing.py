"""Packed sequences against the ids that the tokenizers library gives, piece by piece."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from strata.llm import sequence_packing
from strata.llm.sequence_packing import LONGEST, STEP, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, start int, context string"


def test_every_id_is_in_one_piece_of_a_full_sequence(spark):
    """Invented texts of all lengths, one of them longer than what is tokenised at once."""
    rng = random.Random(6)
    words = ["plain", "Straße", "x1", "12", "—", "\n", "it's", "<|endoftext|>", "\u00a0", "日本"]
    texts = {k: " ".join(rng.choices(words, k=rng.choice([1, 5, 60, 700, 3000]))) for k in range(300)}
    texts |= {300: None, 301: "", 302: "some long text 7 " * 20_000}
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in texts.items()], SCHEMA).repartition(3)
    rows = pack_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").collect()
    plain = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    of_doc, of_sequence, of_step = defaultdict(list), defaultdict(list), defaultdict(set)
    for r in rows:
        of_doc[r.doc_id].append(r)
        of_sequence[r.sequence_id].append(r)
        of_step[r.step].add((r.sequence_id, r.context))
    assert set(of_doc) == set(texts)
    for doc, text in texts.items():
        ids, at = plain.encode(text or "", add_special_tokens=False).ids + [1], 0
        for r in sorted(of_doc[doc], key=lambda r: r.start):
            part = np.array(ids[at : at + r.length], "<u4")
            assert (r.start, r.length, r.ids_crc32, r.doc_tokens) == (at, len(part), crc32(part.tobytes()), len(ids))
            at += r.length
        assert at == len(ids)
    for pieces in of_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at == pieces[0].context <= LONGEST and at & (at - 1) == 0
    assert all(len({c for _, c in s}) == 1 and sum(c for _, c in s) <= STEP for s in of_step.values())
    assert len(rows) <= len(of_sequence) + sum(len(p) > 0 for p in of_sequence.values()) + len(texts)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), f"{FOLDER}/byte_bpe_50k.tiktoken").count() == 0


def test_small_pools_lose_nothing():
    lengths = [random.Random(k).randrange(1, 5000) for k in range(500)]
    full, rest = sequence_packing.pack(lengths)
    pieces = [p for s in full + sequence_packing.in_powers(rest) for p in s]
    assert sum(n for *_, n in pieces) == sum(lengths) and len({(d, s) for d, s, _ in pieces}) == len(pieces)
