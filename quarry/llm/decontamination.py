"""Benchmark passages inside training documents, found by spaced seeds.

A document overlaps a benchmark text when a window of twelve consecutive words equals a window of
the benchmark text in all but at most two places. Each window is cut into four blocks of three words;
two replaced words leave two of the blocks whole. So three fixed masks, which read two blocks and
ignore the none, one or two blocks between them, hit every such overlap. Hits are verified word by
word and extended in both directions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read
from quarry.session import ship_package

BLOCK = 3
WINDOW = 4 * BLOCK
REPLACED = 2
_WORDS = re.compile(r"\w+")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_FILTER_BITS = 22
# Multiplier of the second block of each mask, one per distance between the blocks.
_FAR = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def _word_hashes(text: str) -> np.ndarray:
    """One number per word. Python's own text hash: it is only compared inside one process."""
    words = _WORDS.findall(text.lower())
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _seeds(words: np.ndarray) -> list[np.ndarray]:
    """For each mask, the hash at every position where the whole mask fits."""
    if len(words) < 2 * BLOCK:
        return [words[:0]] * 3
    blocks = sum(words[i: len(words) - BLOCK + 1 + i] * _MIX[i] for i in range(BLOCK))
    blocks ^= blocks >> np.uint64(29)
    return [blocks[: max(0, len(blocks) - gap)] + blocks[gap:] * _FAR[k]
            for k, gap in enumerate((BLOCK, 2 * BLOCK, 3 * BLOCK))]


class SeedIndex:
    """The spaced seeds of a bounded set of benchmark texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.words = [_word_hashes(t) for _, t in items]
        # a text under a window long is compared whole, so its only seeds are those it has
        self.masks = []
        seeds = [_seeds(w) for w in self.words]
        for k in range(3):
            values = np.concatenate([s[k] for s in seeds] or [np.zeros(0, np.uint64)])
            item = np.repeat(np.arange(len(seeds)), [len(s[k]) for s in seeds])
            place = np.concatenate([np.arange(len(s[k])) for s in seeds] or [np.zeros(0, np.int64)])
            order = np.argsort(values, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[values >> np.uint64(64 - _FILTER_BITS)] = True
            self.masks.append((seen, values[order], item[order], place[order]))

    def overlaps(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(item, first word, words, equal words)`` of each overlap, the longest for each item."""
        words = _word_hashes(text)
        lines = set()
        for (seen, values, item, place), found in zip(self.masks, _seeds(words)):
            at = np.flatnonzero(seen[found >> np.uint64(64 - _FILTER_BITS)])
            if not len(at):
                continue
            lo, hi = np.searchsorted(values, found[at], "left"), np.searchsorted(values, found[at], "right")
            hit = hi > lo
            at, lo, size = at[hit], lo[hit], (hi - lo)[hit]
            each = np.repeat(lo - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())
            lines.update(zip(item[each].tolist(), (np.repeat(at, size) - place[each]).tolist()))
        best: dict[int, tuple[int, int, int]] = {}
        for item, shift in lines:
            found = self._verify(words, self.words[item], shift)
            if found and found[1] > best.get(item, (0, 0, 0))[1]:
                best[item] = found
        return [(self.ids[i], *v) for i, v in sorted(best.items())]

    @staticmethod
    def _verify(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
        """The longest stretch covered by windows with few enough replaced words, item word 0 lying at ``shift``; the
        first of equally long ones."""
        start, end = max(0, shift), min(len(doc), shift + len(item))
        window = min(WINDOW, len(item))
        if end - start < window:
            return None
        equal = doc[start:end] == item[start - shift: end - shift]
        total = np.concatenate(([0], np.cumsum(equal)))
        allowed = REPLACED if window == WINDOW else 0
        good = np.flatnonzero(total[window:] - total[:-window] >= window - allowed)
        if not len(good):
            return None
        # windows that neither overlap nor touch belong to different stretches
        gaps = np.flatnonzero(np.diff(good) > window)
        firsts, lasts = good[np.append(0, gaps + 1)], good[np.append(gaps, len(good) - 1)] + window
        longest = np.argmax(lasts - firsts)
        first, last = firsts[longest], lasts[longest]
        return int(start + first), int(last - first), int(total[last] - total[first])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", part_mb: int = 32) -> DataFrame:
    """``(id, item, first_word, words, equal_words)`` for each document and benchmark text that overlap.

    Words are runs of letters, digits and underscores in lower case. Benchmark texts of 6 to 11 words
    count only where they stand whole and unchanged; shorter ones, which are common phrases, never.
    Null texts overlap nothing; a benchmark text that occurs twice is reported under both ids.
    The benchmark is broadcast in parts of at most ``part_mb`` megabytes of text, one pass over the
    documents for each, so that its size is bounded in every task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // (part_mb << 20)) or 1
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    kind = docs.schema[id_col].dataType.simpleString()
    out = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        shared = spark.sparkContext.broadcast([tuple(r) for r in own.collect()])

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = SeedIndex(shared.value)
            for batch in batches:
                rows = [(i, *o) for i, t in zip(batch["id"], batch["text"]) for o in index.overlaps(t)]
                yield pd.DataFrame(rows, columns=["id", "item", "first_word", "words", "equal_words"])

        found = texts.mapInPandas(scan, f"id {kind}, item long, first_word long, words long, equal_words long")
        out = found if out is None else out.union(found)
    return out


def document_benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds a passage of a benchmark text, with the place of the longest overlap."""
    found = benchmark_overlaps(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "first_word", "words", "equal_words")
