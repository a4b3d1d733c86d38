"""Licence notices in documents: phrases, identifier tags and licence expressions.

Two Aho-Corasick automata read each text once. The first finds notice phrases, as consecutive words
whatever stands between them. The second finds identifier tags; the expression behind a tag, such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-4.0``, is parsed by a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read
from quarry.session import ship_package

# Phrases that are counted and placed, and the label of each.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further notices, which only add labels.
NOTICE_PHRASES = {
    "apache license": "apache", "mit license": "mit", "bsd license": "bsd", "mozilla public license": "mpl",
    "public domain": "public-domain", "creative commons zero": "cc0", "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
}
# How far each label restricts reuse, from 0 (free) to 1 (none allowed); unknown ones count as 0.5.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "mit": 0.1, "bsd": 0.1, "apache": 0.1, "isc": 0.1, "cc-by": 0.2, "mpl": 0.4, "lgpl": 0.5,
    "cc-by-sa": 0.6, "gpl": 0.6, "agpl": 0.7, "cc-by-nc": 0.8, "cc-by-nd": 0.8, "reserved": 1.0,
}
TAGS = ("spdx-license-identifier:", "license-expression:")
# Operators by how tightly they bind.
_BINDS = {"or": 1, "and": 2, "with": 3}
_NOT_WORD = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_PIECE = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")


def family(name: str) -> str:
    """The label of a licence identifier: its family, without version and suffixes."""
    name = name.lower()
    known = [label for label in RESTRICTION if name == label or name.startswith((label + "-", label + "+"))]
    return max(known, key=len, default=name)


def to_postfix(expression: str) -> list[str] | None:
    """The expression's names and operators, operands first, as far as it is well formed: it ends before
    the first piece that cannot follow. None if not even a name stands there."""
    out: list[str] = []
    waiting: list[str] = []
    name_next = True
    for piece in _PIECE.findall(expression):
        word = piece.lower()
        if name_next:
            if piece == "(":
                waiting.append("(")
            elif word in _BINDS or piece == ")":
                break
            else:
                out.append(piece)
                name_next = False
        elif word in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                out.append(waiting.pop())
            waiting.append(word)
            name_next = True
        elif piece == ")" and "(" in waiting:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        else:
            break
    if name_next and waiting and waiting[-1] in _BINDS:
        waiting.pop()  # an operator without its second operand
    out += [w for w in reversed(waiting) if w != "("]
    return out or None


def evaluate(postfix: list[str]) -> tuple[set[str], float]:
    """The licences named, and the restriction of the whole: the freer side of an ``or``, the stricter
    of an ``and``; an exception added by ``with`` halves it."""
    stack: list[tuple[set[str], float]] = []
    for piece in postfix:
        if piece in _BINDS:
            (right, strict_right), (left, strict_left) = stack.pop(), stack.pop()
            if piece == "with":
                stack.append((left, strict_left / 2))
            else:
                stack.append((left | right, (min if piece == "or" else max)(strict_left, strict_right)))
        else:
            label = family(piece)
            stack.append(({label}, RESTRICTION.get(label, 0.5)))
    return stack[-1]


@dataclass
class Notices:
    """What one text says about its licence. Places are counted in words from 0."""

    words: int = 0
    places: list[int] = field(default_factory=list)
    base: set[str] = field(default_factory=set)
    labels: set[str] = field(default_factory=set)
    expressions: list[str] = field(default_factory=list)
    restriction: float = 0.0


class Scanner:
    def __init__(self) -> None:
        self.phrases, self.tags = ahocorasick.Automaton(), ahocorasick.Automaton()
        for phrase, label in (BASE_PHRASES | NOTICE_PHRASES).items():
            self.phrases.add_word(f" {phrase} ", (len(phrase) + 2, label, phrase in BASE_PHRASES))
        for tag in TAGS:
            self.tags.add_word(tag, tag)
        self.phrases.make_automaton()
        self.tags.make_automaton()

    def scan(self, text: str | None) -> Notices:
        found = Notices()
        text = text or ""
        lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only
        joined = f" {_NOT_WORD.sub(' ', lowered).strip(' ')} "
        if len(joined) == 2:
            return found
        found.words = joined.count(" ") - 1
        for end, (size, label, base) in self.phrases.iter(joined):
            found.labels.add(label)
            found.restriction = max(found.restriction, RESTRICTION[label])
            if base:
                found.base.add(label)
                found.places.append(joined.count(" ", 0, end - size + 1))
        for end, _ in self.tags.iter(lowered):
            if postfix := to_postfix(text[end + 1:].split("\n", 1)[0]):
                names, restriction = evaluate(postfix)
                found.labels |= names
                found.expressions.append(" ".join(postfix))
                found.restriction = max(found.restriction, restriction)
        return found


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``places`` (starts of base phrases, overlaps included),
    ``base_labels``, ``labels``, ``expressions`` (in postfix order) and ``restriction``, that of the
    strictest notice, 0 without any. Null texts count as empty."""
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", "n_words", "places", "base_labels", "labels", "expressions", "restriction"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                n = scanner.scan(text)
                rows.append((doc, n.words, sorted(n.places), sorted(n.base), sorted(n.labels), n.expressions, n.restriction))
            yield pd.DataFrame(rows, columns=names)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(scan, f"id {kind}, n_words long, places array<long>, base_labels array<string>, "
                                   "labels array<string>, expressions array<string>, restriction double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document, with the restriction they put on reuse as the score."""
    found = scan_licenses(read(spark, root, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        F.col("restriction").alias("score"), F.array_join("expressions", "; ").alias("expressions"))
