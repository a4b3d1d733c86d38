"""Token alignment against every pair of byte ranges, with the tokenizers' own output."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from quarry.llm.alignment import align_tokens, score_links

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of the byte-level vocabulary stands for: printable ones themselves, the
    rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain(texts: list[str | None]) -> list[tuple]:
    """Tokens of both sides, groups and links by comparing all ranges of a text."""
    left = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right, alphabet = sentencepiece.SentencePieceProcessor(model_file=FILES[1]), byte_alphabet()
    links, groups, sizes = [], [], []
    for text in texts:
        whole = f" {text or ''}".encode()
        a = left.encode(f" {text}", add_special_tokens=False) if text else None
        b = right.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in t) for t in a.tokens] if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [right.id_to_piece(i)]]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            links.append([]), groups.append(""), sizes.append((0, 0, 0))
            continue

        def ranges(parts):
            at, out = 0, []
            for p in parts:
                out.append((at, at := at + len(p)))
            return out

        ra, rb = ranges(a_bytes), ranges(b_bytes)
        links.append([(x, y) for x, (s, e) in zip(a.ids, ra) for y, (t, f) in zip(b, rb) if s < f and t < e])
        both = sorted({e for _, e in ra} & {e for _, e in rb})
        parts = [",".join(str(i) for i, (_, e) in zip(a.ids, ra) if lo < e <= hi) + "|"
                 + ",".join(str(i) for i, (_, e) in zip(b, rb) if lo < e <= hi) for lo, hi in zip([0, *both], both)]
        groups.append(";".join(parts)), sizes.append((len(a.ids), len(b), len(parts)))
    held = Counter(p for of_text in links for p in set(of_text))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [(*size, len(found), group, sum(held[p] == most[p[0]] for p in found), sum(held[p] for p in found))
            for size, found, group in zip(sizes, links, groups)]


def test_alignment_equals_comparing_all_ranges(spark):
    rng = random.Random(4)
    words = ["Haus", "tokenizers", "naïve", "日本語", "🙂", "1234567", "don't", "x", "...", "\n", "\n\n", "\t", "", "", "a▁b",
             "<|endoftext|>", "</s>", "unbelievably", "́", "<0x41>"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 14))) for _ in range(250)]
    texts += [None, "", " ", "  two  spaces ", "end\n", "\nstart", "same text", "same text", "long " * 900, "w" * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("pairs", F.lit("clash"))
    for common in (100_000, 20):
        scored = score_links(align_tokens(docs, *FILES), common).orderBy("id").collect()
        found = [(r.n_left, r.n_right, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in scored]
        assert found == plain(texts)
    assert sum(f[0] == 0 for f in found) > 5


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None)], "doc_id long, text string")
    scored = score_links(align_tokens(docs, *FILES)).collect()
    assert sorted((r.id is None, r.n_links, r.count_sum) for r in scored) == [(False, 0, 0), (True, 2, 4), (True, 2, 4)]
    assert score_links(align_tokens(docs.limit(0), *FILES)).count() == 0
