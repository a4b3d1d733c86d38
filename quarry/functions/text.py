"""Text column expressions: HTML cleaning, tokenising, n-grams and token-set overlap.

All are native Spark expressions (regular expressions and higher-order array functions), so text
work stays inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words removed from review tokens.
REVIEW_STOP_WORDS = [
    "a", "an", "and", "as", "at", "be", "but", "by", "for", "in", "is", "it", "of", "on", "or", "that",
    "the", "this", "to", "was", "with",
]

# HTML entities decoded after tags are removed, as (entity, character).
HTML_ENTITIES = [("&amp;", "&"), ("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">")]

# A word: two or more Unicode letters, digits or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html(c) -> Column:
    """Replace each tag (``<`` to the next ``>``) by a space, then decode the basic entities."""
    out = F.regexp_replace(_col(c), "<[^>]*>", " ")
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def letter_tokens(c) -> Column:
    """Maximal runs of ASCII letters of the lower-cased text, in order (empty for NULL)."""
    return F.coalesce(F.regexp_extract_all(F.lower(_col(c)), F.lit("[a-z]+"), 0), F.array().cast("array<string>"))


def drop_words(tokens: Column, words: Sequence[str]) -> Column:
    """Tokens without those in ``words``, order and repeats kept."""
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def review_tokens(c) -> Column:
    """Cleaned review tokens: tags and entities removed, lower-cased letter runs, stop words dropped."""
    return drop_words(letter_tokens(strip_html(c)), REVIEW_STOP_WORDS)


def word_tokens(c) -> Column:
    """Lower-cased runs of two or more Unicode word characters (empty for NULL)."""
    return F.coalesce(F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def word_set(c) -> Column:
    return F.array_distinct(word_tokens(c))


def ngrams(tokens: Column, n: int) -> Column:
    """Runs of ``n`` adjacent tokens joined by one space (empty when there are fewer tokens).

    Built from ``n`` shifted slices zipped together, so the token array is referenced a fixed
    number of times: a lambda that indexed into it would re-evaluate the whole tokeniser once per
    position after Catalyst inlines it.
    """
    if n == 1:
        return tokens
    count = F.size(tokens) - F.lit(n - 1)
    parts = [F.slice(tokens, k + 1, F.greatest(count, F.lit(1))).alias(f"g{k}") for k in range(n)]
    grams = F.transform(F.arrays_zip(*parts), lambda s: F.concat_ws(" ", *[s[f"g{k}"] for k in range(n)]))
    return F.when(count >= 1, grams).otherwise(F.array().cast("array<string>"))


def overlap_share(field_set: Column, query_set: Column) -> Column:
    """|query and field| / |field| over distinct token sets, 0 when the field has no tokens."""
    n = F.size(field_set)
    return F.when(n > 0, F.size(F.array_intersect(query_set, field_set)) / n).otherwise(F.lit(0.0)).cast("double")


def centred_windows(values: Column, width: int, outside=-1) -> Column:
    """For each position p, the values at p - width // 2 ... p + width // 2 (``outside`` beyond
    the ends), built from shifted copies zipped together rather than by indexing inside a lambda."""
    half = width // 2
    n = F.size(values)
    shifted = []
    for d in range(-half, half + 1):
        if d < 0:
            s = F.concat(F.array_repeat(F.lit(outside), F.least(F.lit(-d), n)),
                         F.slice(values, 1, F.greatest(n + F.lit(d), F.lit(0))))
        elif d > 0:
            s = F.concat(F.slice(values, d + 1, F.greatest(n - F.lit(d), F.lit(0))),
                         F.array_repeat(F.lit(outside), F.least(F.lit(d), n)))
        else:
            s = values
        shifted.append(s.alias(f"w{d + half}"))
    return F.transform(F.arrays_zip(*shifted), lambda st: F.array(*[st[f"w{i}"] for i in range(width)]))
