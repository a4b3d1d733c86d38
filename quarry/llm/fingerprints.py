"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases of two to four characters, these into phrases of phrases, and so on. Where a cut falls
depends only on the few symbols around it: coin tossing turns each symbol into the lowest bit in which it differs
from its neighbour, a few times over, until three labels are left, and phrases begin at labels above both
neighbours. So a passage is cut alike wherever it stands, but for its edges, and its phrases have the same names in
every text that holds it.

A fingerprint samples these names with a chance that grows with the text they cover, the same ones in every text,
so two fingerprints tell how much of two texts is the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

# Names in a fingerprint, 8 hexadecimal digits each.
NAMES = 64
# Levels whose phrases count: about 6, 13 and 30 characters long.
LEVELS = (2, 3, 4)
# Text parsed at a time.
SLICE_CHARS = 100_000
_FACTORS = np.random.default_rng(1).integers(1 << 62, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
# The least of three labels that neither neighbour has.
_FREE = np.array([min({0, 1, 2} - {a, b}) for a in range(8) for b in range(8)], np.uint8)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _tossed(own: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The lowest bit in which each number differs from the one before it, doubled, plus its value there.
    Neighbours that differ still do so afterwards; the first of a text is compared with its own opposite."""
    one = own.dtype.type(1)
    differ = np.empty_like(own)
    differ[1:] = own[1:] ^ own[:-1]
    differ[starts] = one
    bit = np.bitwise_count((differ & (~differ + one)) - one)
    return (bit << 1) | (own >> bit & one).astype(np.uint8)


def _labels(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One of three labels for each name, such that neighbours differ; set by the few names around it.
    ``starts`` are the places where texts begin."""
    low = names.astype(np.uint8)
    labels = _tossed(low, starts)
    # equal in their lowest byte: compare all 64 bits
    same = np.flatnonzero(low[1:] == low[:-1]) + 1
    same = same[~np.isin(same, starts)]
    pairs = np.stack((names[same - 1], names[same]), 1).ravel()
    labels[same] = np.minimum(_tossed(pairs, np.arange(0, len(pairs), 2))[1::2], 127)
    for _ in range(3):  # to 14, 8 and 6 labels
        labels = _tossed(labels, starts)
    padded = np.full(len(labels) + 2, 7, np.uint8)
    padded[1:-1] = labels
    # texts do not see each other
    edge = np.zeros(len(labels) + 1, bool)
    edge[starts] = edge[-1] = True
    for label in (5, 4, 3):
        at = np.flatnonzero(padded[1:-1] == label)
        padded[at + 1] = _FREE[np.where(edge[at], 7, padded[at]) * 8 + np.where(edge[at + 1], 7, padded[at + 2])]
    return padded[1:-1]


def _phrases(names: np.ndarray, starts: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The next level's names, which of them start a text, and the character at which each begins."""
    # equal neighbours are one symbol first
    new = np.empty(len(names), bool)
    new[0], new[1:] = True, names[1:] != names[:-1]
    new[starts] = True
    at = np.flatnonzero(new)
    if len(at) < len(names):
        starts, chars = np.searchsorted(at, starts), chars[at]
        names = names[at] + (np.diff(at, append=len(names)) - 1).astype(np.uint64) * _FACTORS[0]
    labels = _labels(names, starts)
    higher = labels[1:] > labels[:-1]
    begins = np.zeros(len(names), bool)
    begins[1:-1] = higher[:-1] & ~higher[1:]
    begins[starts[1:] - 1] = False
    begins[starts] = True
    at = np.flatnonzero(begins)
    length = np.diff(at, append=len(names))
    phrases = names[at] * _FACTORS[1]
    for place in range(1, int(length.max())):
        longer = np.flatnonzero(length > place)
        phrases[longer] += names[at[longer] + place] * _FACTORS[1 + place % 15]
    return _mixed(phrases), np.searchsorted(at, starts), chars[at]


def _fingerprints(texts: list[str]) -> list[str]:
    """Fingerprints of texts that are not empty."""
    lengths = np.array(list(map(len, texts)))
    names = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    starts, chars, held, total = np.cumsum(lengths) - lengths, np.arange(len(names)), [], len(names)
    for level in range(1, max(LEVELS) + 1):
        names, starts, chars = _phrases(names, starts, chars)
        if level in LEVELS:
            doc = np.repeat(np.arange(len(texts)), np.diff(starts, append=len(names)))
            held.append((doc, names, np.diff(chars, append=total)))
    doc, names, size = (np.concatenate(x) for x in zip(*held))
    # the lowest of these are a sample in which a name's chance is in proportion to the text it covers
    rank = (-np.log((_mixed(names) >> np.uint64(11)) / (1 << 53) + 1e-17) / size).astype(np.float32).view(np.uint32)
    order = np.argsort((doc << 32) + rank)
    rank, ends = rank[order].astype(">u4"), np.cumsum(np.bincount(doc, minlength=len(texts)))
    new = np.concatenate(([True], rank[1:] != rank[:-1]))
    new[np.concatenate(([0], ends[:-1]))] = True
    ends = np.cumsum(new)[ends - 1]
    text = rank[new].tobytes().hex()
    return [text[8 * a: 8 * min(b, a + NAMES)] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text; nothing for null and empty ones."""
    out = [""] * len(texts)
    full = [i for i, t in enumerate(texts) if t]
    parts = np.cumsum([len(texts[i]) for i in full]) // SLICE_CHARS
    for part in np.split(np.array(full, np.int64), np.flatnonzero(np.diff(parts)) + 1) if full else []:
        for i, fingerprint in zip(part.tolist(), _fingerprints([texts[i] for i in part])):
            out[i] = fingerprint
    return out


def likeness(a: str, b: str) -> float:
    """How much of two texts is the same, from 0 to 1, by their fingerprints."""
    if a == b:
        return 1.0
    left, right = ({x[i: i + 8] for i in range(0, len(x), 8)} for x in (a, b))
    # a full sample says nothing about names above its highest
    known = min((x[-8:] for x in (a, b) if len(x) == 8 * NAMES), default="g")
    either = sum(x <= known for x in left | right)
    both = sum(x <= known for x in left & right)
    return 2 * both / (either + both) if either else 0.0


def with_fingerprints(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text, which replaces a column of that name. Null and empty texts have an
    empty one, equal texts equal ones."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def parse(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts.tolist()))

    return docs.withColumn(name, parse(text_col))
