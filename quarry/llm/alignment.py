"""Which tokens of one tokenizer cover the same text as which tokens of another.

Both tokenizers cut a text into pieces that cover it byte for byte. Each token's start is looked up among
the starts of the other side (the last one at or before it): that is the token which covers it. Taken in both
directions, these matches are all pairs of tokens that overlap. Where two tokens start together, a new group
begins, the smallest stretch that both sides cut out.

Words repeat, so each Python worker remembers the tokens of the words it has seen; neither tokenizer joins
text over a single space.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read, stored
from quarry.session import ship_package

# Words remembered by each Python worker, about 300 bytes each.
CACHED_WORDS = 400_000
# Text aligned at a time: some 300 bytes of memory for each of its characters.
SLICE_CHARS = 500_000
# The public split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE = re.compile("<0x([0-9A-F]{2})>")
# A space beside other white space; only a lone one is sure to part tokens.
_CROWDED = re.compile(r"\s | \s|^ | $")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class ByteTokens:
    """A byte-level vocabulary, read from a file of ranks."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes[rank] = token

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(f" {text}")


class PieceTokens:
    """A vocabulary of pieces with byte fallback, which puts a space before the text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.processor.id_to_piece, range(self.processor.vocab_size()))
        self.bytes = [bytes.fromhex(m[1]) if (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]

    def encode(self, text: str) -> list[int]:
        return self.processor.encode(text)


class WordPairs(dict):
    """Tokens of space-free text on both sides, as ``(left, right)`` packed numbers (id, then bytes covered);
    None where the tokens do not spell the text."""

    def __init__(self, left: str, right: str):
        super().__init__()
        self.sides = ByteTokens(left), PieceTokens(right)
        self.sizes = [np.array(list(map(len, s.bytes)), np.int64) for s in self.sides]
        # each id as text, followed by what parts it from the next one in a group or ends its side
        self.names = [np.array([[f"{i}{end}" for i in range(len(s.bytes))] for end in ends], object)
                      for s, ends in zip(self.sides, (",|", ",;"))]

    def learn(self, words: list[str]) -> None:
        """Tokenise all words as one text, and cut its tokens where the words end."""
        coded = [f" {w}".encode("utf-8", "surrogatepass") for w in words]
        ends, whole = np.cumsum(list(map(len, coded))), b"".join(coded)
        cut = []
        for side, size in zip(self.sides, self.sizes):
            ids = side.encode(" ".join(words))
            if b"".join(map(side.bytes.__getitem__, ids)) != whole:
                if len(words) == 1:
                    self[words[0]] = None
                else:
                    half = len(words) // 2
                    self.learn(words[:half])
                    self.learn(words[half:])
                return
            ids = np.array(ids, np.int64)
            packed = (ids << 32 | size[ids]).tobytes()
            at = [0, *(8 * np.searchsorted(np.cumsum(size[ids]), ends, "left") + 8).tolist()]
            cut.append([packed[a:b] for a, b in zip(at, at[1:])])
        self.update(zip(words, zip(*cut)))

    def tokens(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Both sides' packed tokens of each text; none for texts that are empty or not spelt by them."""
        split = [_LONE_SPACE.split(t) if _CROWDED.search(t) else t.split(" ") for t in texts]
        if len(self) > CACHED_WORDS:
            self.clear()
        new = list({w for words in split for w in words if w not in self and w})
        # white space at a word's end would run together with the space behind it
        alone = [w for w in new if w != w.strip()]
        new = [w for w in new if w == w.strip()]
        for part in [*([w] for w in alone), *(new[at: at + 2000] for at in range(0, len(new), 2000))]:
            self.learn(part)
        for words in split:
            known = [self.get(w) for w in words]
            yield (b"", b"") if None in known else tuple(map(b"".join, zip(*known)))


@functools.cache
def word_pairs(left: str, right: str) -> WordPairs:
    """The vocabularies of this process, which keep their words from task to task."""
    return WordPairs(left, right)


def _side(tokens: list[bytes]) -> pd.DataFrame:
    """One row per token: its document, id, place ``at`` in the joined texts, and number."""
    packed = np.frombuffer(b"".join(tokens), np.int64)
    size = packed & 0xFFFFFFFF
    doc = np.repeat(np.arange(len(tokens)), [len(t) // 8 for t in tokens])
    return pd.DataFrame({"doc": doc, "id": packed >> 32, "at": np.cumsum(size) - size, "n": np.arange(len(packed))})


def align(texts: list[str], vocabulary: WordPairs) -> pd.DataFrame:
    """A row per text: numbers of tokens, groups and links, the groups as text, and its different linked id
    pairs (left id in the upper 32 bits) with the times each occurs."""
    tokens = list(vocabulary.tokens(texts))
    left, right = _side([t[0] for t in tokens]), _side([t[1] for t in tokens])
    covered = pd.merge_asof(left, right, on="at", by="doc", suffixes=("", "_other"))["n_other"].to_numpy(np.int64)
    covering = pd.merge_asof(right, left, on="at", by="doc", suffixes=("", "_other"))["n_other"].to_numpy(np.int64)
    left_at, right_at = left["at"].to_numpy(), right["at"].to_numpy()
    # both directions find the pairs that start together, which is where groups begin
    starts, other_starts = right_at[covered] == left_at, left_at[covering] == right_at
    ids, other_ids = left["id"].to_numpy(), right["id"].to_numpy()
    apart = ~other_starts
    pairs = np.concatenate([ids << 32 | other_ids[covered], ids[covering[apart]] << 32 | other_ids[apart]])
    docs = np.concatenate([left["doc"].to_numpy(), right["doc"].to_numpy()[apart]])
    pairs = pairs[np.argsort(docs, kind="stable")]

    # a group's left tokens stand before its right ones, which stand before the next group
    first, other_first = np.flatnonzero(starts), np.flatnonzero(other_starts)
    group, other_group = np.cumsum(starts) - 1, np.cumsum(other_starts) - 1
    names = np.empty(len(ids) + len(other_ids), object)
    last, other_last = np.append(starts[1:], True).astype(int), np.append(other_starts[1:], True).astype(int)
    if len(ids):
        names[np.arange(len(ids)) + other_first[group]] = vocabulary.names[0][last, ids]
        names[np.arange(len(other_ids)) + np.append(first, len(ids))[other_group + 1]] = vocabulary.names[1][other_last, other_ids]

    n = len(texts)
    counts = {"n_left": np.bincount(left["doc"], minlength=n), "n_right": np.bincount(right["doc"], minlength=n),
              "n_groups": np.bincount(left["doc"][starts], minlength=n), "n_links": np.bincount(docs, minlength=n)}
    name_ends = np.cumsum(counts["n_left"] + counts["n_right"]).tolist()
    groups = ["".join(names[a:b])[:-1] for a, b in zip([0, *name_ends], name_ends)]
    link_ends = np.cumsum(counts["n_links"]).tolist()
    different = [np.unique(pairs[a:b], return_counts=True) for a, b in zip([0, *link_ends], link_ends)]
    return pd.DataFrame(counts | {"groups": groups, "pairs": [d[0] for d in different], "times": [d[1] for d in different]})


def align_tokens(docs: DataFrame, left: str, right: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_left, n_right, n_groups, n_links, groups, pairs, times)`` for each row of ``docs``.

    ``left`` is a file of byte-level ranks, ``right`` a piece model with byte fallback; both see the text with a
    space before it, and names of special tokens as plain text. ``groups`` reads ``a1,a2|b1;a3|b2,b3``: left and
    right ids of each group in order. Texts that are null or empty, or that either side does not spell byte for
    byte, have no tokens. Repeated rows stay rows of their own, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = word_pairs(left, right)
        for batch in batches:
            ends = np.cumsum([len(t or "") for t in batch["text"]]) // SLICE_CHARS
            for _, part in batch.groupby(ends, sort=False):
                found = align([t or "" for t in part["text"]], vocabulary)
                found.insert(0, "id", part["id"].to_numpy())
                yield found

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(scan, f"id {kind}, n_left long, n_right long, n_groups long, n_links long, groups string, "
                                   "pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, count, best)``: how many rows of ``aligned`` hold each id pair, and whether no other pair of its
    left id is held by more."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count")), "pair_counts")
    left = F.shiftright("pair", 32).alias("left")
    most = counts.groupBy(left).agg(F.max("count").alias("most"))
    return counts.withColumn("left", left).join(most, "left").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, common: int = 100_000) -> DataFrame:
    """``aligned`` with ``n_best``, its links whose pair is the commonest of its left id, and ``count_sum``, the
    sum of ``count`` over its links, counted over all rows.

    Pairs that hold over one ``common``-th of all entries, fewer than ``common`` by that rule, are broadcast.
    The others meet their counts in a shuffle, where none of them is common enough to burden a task.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = stored(pair_counts(rows), "scored_pairs")
    total = counts.agg(F.sum("count")).first()[0] or 0
    often = F.col("count") * common > total
    entries = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("e")).select(
        "_row", F.col("e.pairs").alias("pair"), F.col("e.times").alias("times"))
    frequent = F.broadcast(counts.where(often))

    def sums(met: DataFrame) -> DataFrame:
        return met.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                       F.sum(F.col("times") * F.col("count")).alias("count_sum"))

    rare = entries.join(frequent.select("pair"), "pair", "left_anti").join(counts.where(~often), "pair")
    scores = sums(entries.join(frequent, "pair")).union(sums(rare)).groupBy("_row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(scores, "_row", "left").select(
        *aligned.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")])


def document_token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's alignment between the byte-level and the piece vocabulary, with corpus-wide counts."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                           os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = score_links(aligned.withColumn("groups", digest))
    return scored.select(F.col("id").alias("doc_id"), F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups",
                         "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
