"""Packing of tokenised documents into training sequences of a fixed length.

Only the lengths of the pieces matter for the plan, and there are at most ``capacity`` different ones.
So the cluster counts pieces by length, the plan is made once from those counts, and every piece finds
its place by its rank among the pieces of its length. The plan fills gaps exactly as long as it can:
the longest length left is completed by one, two or three others that sum to its gap, as many
times over as all of them are available; what is left goes where it fits best.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read, stored
from quarry.session import ship_package

# Words remembered by each Python worker; about 200 bytes each.
CACHED_WORDS = 1_000_000
# Bits of a place key that hold the rank; the length stands above them.
_RANK_BITS = 48
_TAIL = re.compile(rb"(.*[a-z0-9])([!-&(-/:-@\[-`{-~]+)", re.S)


class WordIds(dict):
    """Token ids of space-free pieces of text as bytes, for tokenizers that lower-case and drop white space.

    Such a tokenizer never joins characters over a space, so a text's ids are those of its words in
    turn, and each word is tokenised once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        for at in range(0, len(texts), 128):
            # lower-cases A-Z and splits at ASCII white space; the tokenizer does the rest. Special tokens
            # count in their exact case only, so words that may hold one keep theirs
            coded = [t.encode("utf-8", "surrogatepass") for t in texts[at: at + 128]]
            words = [[w if b"<|" in w else w.lower() for w in t.split()] if b"<|" in t else t.lower().split() for t in coded]
            if len(self) > CACHED_WORDS:
                self.clear()
            # punctuation behind a letter or digit is a piece of its own, so most new words have known parts
            new = {w: m.groups() if (m := _TAIL.fullmatch(w)) and b"<|" not in w else (w,)
                   for of_text in words for w in of_text if w not in self}
            parts = list({part for split in new.values() for part in split if part not in self})
            found = self.tokenizer.encode_batch([p.decode("utf-8", "surrogatepass") for p in parts], add_special_tokens=False)
            for part, encoding in zip(parts, found):
                ids = encoding.ids
                self[part] = struct.pack(f"<{len(ids)}I", *ids)
            self.update({w: b"".join(map(self.__getitem__, split)) for w, split in new.items()})
            for of_text in words:
                yield b"".join(map(self.__getitem__, of_text))


@functools.cache
def word_ids(path: str) -> WordIds:
    """The tokenizer of this process, which keeps its words from task to task."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """``(id, piece, start, length, ids_crc32)``: every document's token ids followed by ``end_id``, cut
    only where they exceed ``capacity``. A null text counts as empty, so it is ``end_id`` alone."""
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, data in zip(batch["id"], ids.encode([t or "" for t in batch["text"]])):
                data += end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at: at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, f"id {kind}, piece int, start long, length int, ids_crc32 long")


class _Plan:
    """Sequences to fill, as ``(lengths, times)``, from the number of pieces of each length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.sequences: list[tuple[tuple[int, ...], int]] = []
        self.pairs: np.ndarray | None = None

    def _pair_sums(self) -> np.ndarray:
        """Which sums two available lengths can have. Availability only falls, so an older index holds
        every sum there is, and is made anew only after it has misled a search."""
        if self.pairs is None:
            have = (self.left > 0).astype(np.float32)
            size = 1 << (2 * len(have)).bit_length()
            sums = np.fft.irfft(np.fft.rfft(have, size) ** 2, size)
            self.pairs = sums[: self.capacity + 1] > 0.5
        return self.pairs

    def _pair(self, gap: int) -> tuple[int, int] | None:
        """The two available lengths that sum to ``gap``, the longer as long as it can be."""
        longer = np.arange(gap - 1, (gap + 1) // 2 - 1, -1)
        fits = (self.left[longer] > 0) & (self.left[gap - longer] > np.where(2 * longer == gap, 1, 0))
        at = np.flatnonzero(fits)
        return (int(longer[at[0]]), int(gap - longer[at[0]])) if len(at) else None

    def _complement(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that fill ``gap`` exactly."""
        if self.left[gap]:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        for fresh in (False, True):
            if fresh:
                self.pairs = None
            sums = self._pair_sums()
            longest = np.flatnonzero((self.left[: gap] > 0) & sums[gap - np.arange(gap)])[::-1]
            for first in longest[: None if fresh else 8].tolist():
                self.left[first] -= 1
                pair = self._pair(gap - first)
                self.left[first] += 1
                if pair:
                    return (first, *pair)
        return None

    def fill_exactly(self) -> None:
        self.sequences.append(((self.capacity,), int(self.left[self.capacity])))
        self.left[self.capacity] = 0
        for length in range(self.capacity - 1, 0, -1):
            while self.left[length]:
                self.left[length] -= 1
                others = self._complement(self.capacity - length)
                self.left[length] += 1
                if not others:
                    break
                lengths = (length, *others)
                used = np.bincount(lengths, minlength=self.capacity + 1)
                times = int((self.left[used > 0] // used[used > 0]).min())
                self.left -= times * used
                self.sequences.append((lengths, times))

    def fill_best(self) -> None:
        """Longest first, each piece into the open sequence with the smallest gap that takes it."""
        by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
        for length in range(self.capacity, 0, -1):
            n = int(self.left[length])
            while n:
                gap = min((g for g in by_gap if g >= length), default=self.capacity)
                lengths, times = by_gap[gap].pop() if by_gap.get(gap) else ((), -(-n // (self.capacity // length)))
                if gap in by_gap and not by_gap[gap]:
                    del by_gap[gap]
                used = min(times, n)
                n -= used
                if times > used and lengths:
                    by_gap[gap].append((lengths, times - used))
                by_gap[gap - length].append(((*lengths, length), used))
            self.left[length] = 0
        self.sequences += [x for sequences in by_gap.values() for x in sequences]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, times)`` for ``counts`` pieces of each length: how many sequences hold which lengths."""
    plan = _Plan(counts, capacity)
    plan.fill_exactly()
    plan.fill_best()
    return [(lengths, times) for lengths, times in plan.sequences if times]


def pack(pieces: DataFrame, capacity: int = 4096, spread: int = 64) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in place of any columns of these names; needs the columns ``id``,
    ``piece`` and ``length``.

    Pieces of one length are interchangeable. They are ranked in ``spread`` groups each, so that a
    very common length is no single task's work. ``pieces`` must give the same rows when read twice.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(spread)).cast("int"))
    groups = pieces.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    places, taken, sequence = [], defaultdict(int), 0
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            places.append(((length << _RANK_BITS) + taken[length], sequence - taken[length], offset))
            taken[length] += times
            offset += length
        sequence += times
    plan = spark.sparkContext.broadcast(np.array(sorted(places), np.int64).reshape(-1, 3))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        """The last range of ranks that starts at or before the piece's own."""
        starts, shifts, offsets = plan.value.T
        at = np.searchsorted(starts, (lengths.to_numpy(np.int64) << _RANK_BITS) + ranks.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": ranks + shifts[at], "offset": offsets[at]})

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    in_group = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*columns)) - 1
    ranked = pieces.withColumn("_rank", in_group).join(groups, ["length", "_group"])
    return ranked.select(*columns, place("length", F.col("_rank") + F.col("_before")).alias("_place")).select(*columns, "_place.*")


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's pieces with their place in a training sequence."""
    return pack(stored(token_pieces(docs, tokenizer, id_col, text_col, capacity, end_id), "pieces"), capacity)


def document_packing(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read(spark, root, "documents"), tokenizer)
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", F.col("length").cast("long").alias("length"),
                         "ids_crc32", "sequence_id", "offset")
