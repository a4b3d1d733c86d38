"""Packing: exact round trip of the token ids, full use of each sequence, and the plan's quality."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import WordIds, pack, pack_documents, plan_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["", "One two.\nThree  four\t five six", "it's don't <|endoftext|> x<|startoftext|>y", "É é İstanbul ΣΑΣ ΣΑΣ.", "12 345 … 日本語\x1fテスト",
         "a\r\nb   c"]


def test_word_by_word_ids_equal_those_of_whole_texts():
    whole, words = Tokenizer.from_file(TOKENIZER), WordIds(TOKENIZER)
    for text, ids in zip(TEXTS, words.encode(TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_special_tokens_count_in_their_exact_case_only():
    whole, words = Tokenizer.from_file(TOKENIZER), WordIds(TOKENIZER)
    texts = ["No mark: <|EndOfText|> X<|STARTOFTEXT|>Y", "A mark: <|endoftext|>Z"]
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_within_capacity(seed):
    rng = random.Random(seed)
    counts = {length: rng.choice([1, 3, 50]) for length in rng.sample(range(1, 101), rng.choice([1, 5, 60]))}
    placed: dict[int, int] = {}
    sequences = 0
    for lengths, times in plan_sequences(counts, 100):
        assert sum(lengths) <= 100
        sequences += times
        for length in lengths:
            placed[length] = placed.get(length, 0) + times
    assert placed == counts
    if len(counts) == 60:
        assert sequences <= 1.02 * sum(k * v for k, v in counts.items()) / 100 + 1


def test_documents_are_whole_and_sequences_without_gaps(spark):
    rows = [(i, t) for i, t in enumerate([*TEXTS, None, "word " * 50, "word " * 50])] + [(5, TEXTS[5]), (None, "no id")]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER, capacity=16).collect()
    whole = Tokenizer.from_file(TOKENIZER)
    for doc, text in rows[:10]:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in packed if r.id == doc})
        assert [p[1] for p in pieces] == list(range(0, len(ids), 16))
        assert all(zlib.crc32(np.array(ids[s: s + 16], "<u4").tobytes()) == crc for _, s, _, crc in pieces)
    at = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 16
    assert sum(r.id == 5 for r in packed) == 2 * len({r.piece for r in packed if r.id == 5})


def test_no_pieces(spark):
    assert pack(spark.createDataFrame([], "id long, piece int, length int")).count() == 0
