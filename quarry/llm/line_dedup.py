"""Removal of lines that repeat an earlier line of the corpus, exactly or but for a few words.

A line is a sequence of words parted by single spaces; its distance to another is the number of
words to insert, delete or replace. One such edit is allowed, and in long lines one for every 20 words.

Lines within one word of each other share a *deletion variant*:
the same sequence once one word is left out of either. Variants are compared as hashed keys, so
near lines meet in an equi-join, and one aggregate per key finds the earliest of them without
listing pairs.

Emitting a variant per word of every line would multiply the corpus. Two lines one word apart also
agree on the whole of their first or last half, so lines whose halves occur in no other line are
set aside first; that test loses nothing, and leaves a few lines in a hundred.

Where ``k`` > 1 edits are allowed, lines meet by segments, which end behind each word of seven letters or more.
An edit changes at most two segments, so of any ``2k + 1`` segments of a line one occurs in each near line, and
if both lines take their first ``2k + 1`` in a common order, they have one of these in common. The order puts
long segments first, which few lines share. A line with too few segments also meets others of its kind by
runs of three words, of which an edit changes three. Pairs that meet and are of similar length are compared
in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read, stored


def _words(line: Column) -> Column:
    """Number of words: one more than the spaces."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


# What a key's lowest two bits say it is made from.
_LAST_HALF, _FIRST_HALF, _SEGMENT = 0, 1, 2


def _marked(key: Column, kind: int) -> Column:
    return key.bitwiseAND(F.lit(-4)).bitwiseOR(F.lit(kind))


def _half_keys(line: Column, words: Column) -> Column:
    """Hashes of the first and last half, for a partner as long or one word shorter or longer."""
    keys = []
    for half in (F.floor(words / 2).cast("int"), F.floor((words - 1) / 2).cast("int")):
        keys += [_marked(F.xxhash64(half, F.call_function("substring_index", line, F.lit(" "), count)), kind)
                 for kind, count in ((_FIRST_HALF, half), (_LAST_HALF, -half))]
    return F.array_distinct(F.array(*keys))


def _run_keys(words: Column, edits: Column) -> Column:
    """Keys of the line's first ``3 * edits + 1`` different runs of three words, those with most letters first."""
    def key(all_words: Column, i: Column) -> Column:
        run = [F.get(all_words, i), F.get(all_words, i + 1), F.get(all_words, i + 2)]
        letters = F.least(F.lit(127), sum((F.length(w) for w in run), F.lit(0)))
        return F.shiftleft((127 - letters).cast("long"), 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(*run), 8))

    # an array of one binds the words, which would otherwise be split anew for every run
    runs = F.transform(F.array(words), lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: key(w, i)))
    return F.slice(F.sort_array(F.array_distinct(F.get(runs, F.lit(0)))), 1, 3 * edits + 1)


def _long_keys(line: Column, edits: Column) -> Column:
    """Keys by which a line meets those within its number of edits: its longest different segments, and runs
    where these are too few."""
    segments = F.transform(F.split(line, " (?<=[^ ]{7} )"), lambda s: F.shiftleft(
        (127 - F.least(F.lit(127), F.length(s))).cast("long"), 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(s), 8)))
    # an array of one binds the segments, which would otherwise be made anew for each use
    keys = F.get(F.transform(F.array(F.sort_array(segments)), lambda s: F.when(
        F.size(s) > 2 * edits, F.slice(s, 1, 2 * edits + 1)).otherwise(F.concat(s, _run_keys(F.split(line, " "), edits)))), F.lit(0))
    return F.array_distinct(F.transform(keys, lambda key: _marked(key, _SEGMENT)))


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line, with the document's key and the line's number. Blank lines are left out."""
    lines = docs.select("_id", "_text_key", F.posexplode(F.split("_text", "\n")).alias("_at", "_line"))
    return lines.where(F.trim("_line") != "")


def _variants(candidates: DataFrame) -> DataFrame:
    """The hashed deletion variants of each candidate line, and the hash of the whole line.

    A sequence's hash is the exclusive or of its words' hashes, each taken with its position. Leaving
    out word i keeps the positions before i and lowers those after it by one, so all variants of a
    line follow from two running totals. Where only the first half (``after``) or the last (``before``)
    occurs elsewhere, the differing word lies in the rest, and the other variants are not needed.
    """
    words = candidates.select("position", "after", "before", F.posexplode(F.split("_line", " ")).alias("i", "word"))
    words = words.select("position", "after", "before", "i", F.xxhash64("word", "i").alias("here"), F.xxhash64("word", F.col("i") - 1).alias("moved"))
    line = Window.partitionBy("position")
    before = line.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    after = line.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    left_out = words.select(
        "position", "after", "before", "i", F.count("i").over(line).alias("words"), F.bit_xor("here").over(line).alias("whole"),
        F.coalesce(F.bit_xor("here").over(before), F.lit(0)).bitwiseXOR(
            F.bit_xor("moved").over(line)).bitwiseXOR(F.bit_xor("moved").over(after)).alias("variant"))
    rows = F.array(
        # replaced word: both lines leave out the word at the same place
        F.struct(F.xxhash64("variant", "i", "words").alias("key"), F.lit(True).alias("shorter")),
        # inserted word: this line without a word is another line as a whole
        F.struct(F.xxhash64("variant", F.col("words") - 1).alias("key"), F.lit(False).alias("shorter")))
    whole = F.struct(F.xxhash64("whole", "words").alias("key"), F.lit(True).alias("shorter"))
    half = F.floor((F.col("words") - 1) / 2)
    needed = (F.col("after") & (F.col("i") >= half)) | (F.col("before") & (F.col("i") < F.col("words") - half))
    rows = F.when(needed, rows).otherwise(F.slice(rows, 1, 0))
    return left_out.select("position", F.explode(
        F.when(F.col("i") == 0, F.concat(rows, F.array(whole))).otherwise(rows)).alias("v")).select("position", "v.*")


def _within_one_word(a: Column, b: Column) -> Column:
    """Whether word arrays ``a`` and ``b`` are at most one insertion, deletion or replacement apart."""
    shared = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
    rest = F.greatest(F.size(a), F.size(b))
    tail_a = F.slice(a, F.when(F.size(a) >= F.size(b), shared + 1).otherwise(shared), rest)
    tail_b = F.slice(b, F.when(F.size(b) >= F.size(a), shared + 1).otherwise(shared), rest)
    return (shared == 0) | ((F.abs(F.size(a) - F.size(b)) <= 1) & (tail_a == tail_b))


def near_repeats(candidates: DataFrame) -> DataFrame:
    """Positions of the lines of ``(position, _line, after, before)``, all different, that have an earlier
    one within one word."""
    variants = stored(_variants(candidates), "line_variants")
    # "shorter" members of a key are equal as they stand or differ in one replaced word; the others
    # exceed it by a word, and may be two words from each other, so they only look at "shorter" ones
    first = variants.groupBy("key").agg(
        F.min(F.when(F.col("shorter"), F.col("position"))).alias("shorter_first"),
        F.min(F.when(~F.col("shorter"), F.col("position"))).alias("longer_first"), F.count(F.lit(1)).alias("n"))
    met = variants.join(first.where("n > 1"), "key")
    earlier = F.when(F.col("shorter"), F.least("shorter_first", "longer_first")).otherwise(F.col("shorter_first"))
    pairs = met.select("position", earlier.alias("earlier")).where("earlier < position").distinct()
    lines = candidates.select("position", F.split("_line", " ").alias("words"))
    pairs = pairs.join(lines, "position").join(
        lines.select(F.col("position").alias("earlier"), F.col("words").alias("earlier_words")), "earlier")
    return pairs.where(_within_one_word(F.col("words"), F.col("earlier_words"))).select("position").distinct()


def _word_codes(hashes: Column, shift: int) -> Column:
    """A string with one character for each word, one of 51,200 by the word's hash. Two such strings with different
    ``shift`` tell words apart but for one pair in two thousand million."""
    codes = F.transform(hashes, lambda h: F.hex(F.shiftrightunsigned(h, shift) % 0xC800 + 0x1000))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _maybe_in(rows: DataFrame, wanted: DataFrame, *columns: str, bits: int = 27) -> DataFrame:
    """``rows`` without most of those whose ``columns`` are not in ``wanted``; no row that is in it gets lost.

    Spares the shuffle of a join most of its rows. One of ``2 ** bits`` bits is set for each wanted row, 16 MB in
    all however many there are, and broadcast in pieces of 4 KB.
    """
    place = F.xxhash64(*columns).bitwiseAND(F.lit((1 << bits) - 1))
    piece, bit = F.shiftright(place, 15).alias("_piece"), place.bitwiseAND(F.lit(32767))
    marks = wanted.select(piece, bit.alias("_bit")).groupBy("_piece").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    # as 512 numbers of 64 bits, the first byte of each on top
    numbers = F.transform(F.sequence(F.lit(0), F.lit(511)), lambda i: F.conv(F.hex(F.substring("_marks", i * 8 + 1, F.lit(8))), 16, -10).cast("long"))
    marks = marks.select("_piece", numbers.alias("_marks"))
    place_in = (56 - F.shiftright(bit, 3) % 8 * 8 + bit % 8).cast("int")
    is_set = F.getbit(F.get("_marks", F.shiftright(bit, 6).cast("int")), place_in) == 1
    return rows.withColumn("_piece", piece).join(F.broadcast(marks), "_piece").where(is_set).drop("_piece", "_marks")


def near_long_repeats(candidates: DataFrame, words_per_edit: int) -> DataFrame:
    """Positions of the lines of ``(position, _line, keys)``, all different and long enough for two edits, that
    have an earlier one within an edit for every ``words_per_edit`` words of the shorter line. Lines that near
    share one of their ``keys``."""
    words = F.col("words")
    # each edit flips at most two bits of the words' parities, which tells most other lines apart
    parities = F.aggregate(words, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 58).cast("int"))))
    lines = stored(candidates.select("position", "keys", F.transform(F.split("_line", " "), lambda w: F.xxhash64(w)).alias("words")).select(
        "position", F.size(words).alias("n"), parities.alias("bits"), _word_codes(words, 34).alias("codes"),
        _word_codes(words, 3).alias("other_codes"), "keys"), "long_lines")
    # near lines are of the same or of neighbouring sizes
    size = F.floor(F.log("n") / (1.001 * math.log1p(1 / words_per_edit))).cast("int")
    members = lines.select(F.struct("position", "n", "bits").alias("line"), size.alias("size"), F.explode("keys").alias("key"))

    def edits(a: str, b: str) -> Column:
        return F.floor(F.least(F.col(f"{a}n"), F.col(f"{b}n")) / words_per_edit).cast("int")

    may_be_near = (F.col("earlier.position") < F.col("line.position")) & (
        F.abs(F.col("line.n") - F.col("earlier.n")) <= edits("line.", "earlier.")) & (
        F.bit_count(F.col("line.bits").bitwiseXOR(F.col("earlier.bits"))) <= 2 * edits("line.", "earlier."))

    def met(pairs: DataFrame) -> DataFrame:
        return pairs.where(may_be_near).select("line.position", F.col("earlier.position").alias("earlier")).distinct()

    def near(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        # both sides are the same table, so its rows are dealt once
        both = pairs.alias("pair").join(texts.alias("a"), F.col("pair.position") == F.col("a.position")).join(
            texts.alias("b"), F.col("pair.earlier") == F.col("b.position"))
        same = [F.call_function("levenshtein", F.col(f"a.{c}"), F.col(f"b.{c}"), edits("a.", "b.")) >= 0 for c in ("codes", "other_codes")]
        return both.where(same[0] & same[1]).select("pair.position").distinct()

    # most lines of a large group are near its first; only the others are compared with every member
    texts = lines.select("position", "n", "codes", "other_codes")
    first = members.groupBy("key", "size").agg(F.min("line").alias("earlier"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    found = stored(near(met(members.join(first, ["key", "size"])), texts), "near_first")
    rest = members.join(found, F.col("line.position") == found["position"], "left_anti").select(
        "line", "key", F.explode(F.array(*[F.col("size") + i for i in (-1, 0, 1)])).alias("size"))
    pairs = stored(met(rest.join(members.withColumnRenamed("line", "earlier"), ["key", "size"])), "line_pairs")
    ends = pairs.select("position").union(pairs.select("earlier"))
    return found.union(near(pairs, _maybe_in(texts, ends, "position")))


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5,
                 words_per_edit: int = 20) -> DataFrame:
    """``docs`` with each line kept only where it occurs first, plus the numbers ``lines`` and ``lines_kept``, in place of
    any columns of these names.

    A line goes if an earlier one, by id and line number, equals it, or if it has at least
    ``min_words`` words and an earlier one is near it (whether or not that one stays): within one word,
    or within one for every ``words_per_edit`` (5 at least) words of the shorter line if that is more.
    Blank lines always stay. Null texts stay null with zero lines. Rows that repeat both id and text
    keep the same lines; a null id sorts first.
    """
    if words_per_edit < 5:
        raise ValueError("words_per_edit must be 5 at least")
    own = [c for c in docs.columns if c != text_col]
    keyed = docs.select(F.struct(*own).alias("_row") if own else F.lit(0).alias("_row"), F.col(id_col).alias("_id"),
                        F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("_text_key"))
    lines = _lines(keyed)
    position = F.struct("_id", "_text_key", "_at")
    lines = lines.withColumn("_n", _words(F.col("_line")))
    n, long = F.col("_n"), 2 * words_per_edit
    segments = _long_keys(F.col("_line"), F.floor(n / words_per_edit).cast("int"))
    halves = _half_keys(F.col("_line"), n)
    keys = F.when(n > long, segments).when(n == long, F.concat(halves, segments)).otherwise(halves)
    hashed = lines.select(position.alias("position"), F.xxhash64("_line").alias("h1"), F.xxhash64(F.lit(1), "_line").alias("h2"),
                          F.when(n >= min_words, keys).alias("keys"))
    first = hashed.groupBy("h1", "h2").agg(F.min("position").alias("position"), F.first("keys").alias("keys"))
    first = stored(first.select("position", "keys", F.monotonically_increasing_id().alias("row")), "first_lines")

    held = first.select("row", F.explode("keys").alias("key"))
    shared = stored(held.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "shared_keys")
    kind = F.col("key").bitwiseAND(F.lit(3))
    near = _maybe_in(held, shared, "key").join(shared, "key").groupBy("row").agg(
        F.bool_or(kind == _FIRST_HALF).alias("after"), F.bool_or(kind == _LAST_HALF).alias("before"),
        F.collect_list(F.when(kind == _SEGMENT, F.col("key"))).alias("keys"))
    near = stored(near.join(first.select("row", "position"), "row").drop("row"), "near_positions")
    # of the same type, so that the join's partitions serve to drop repeated rows
    texts = lines.select(position.cast(near.schema["position"].dataType).alias("position"), "_line", "_n")
    texts = _maybe_in(texts, near, "position")
    candidates = stored(texts.join(near, "position").dropDuplicates(["position"]), "near_lines")
    dropped = near_repeats(candidates.where("after or before")).union(
        near_long_repeats(candidates.where((n >= long) & (F.size("keys") > 0)), words_per_edit))

    kept = first.select("position").join(dropped, "position", "left_anti")
    kept = kept.groupBy(F.col("position._id").alias("_id"), F.col("position._text_key").alias("_text_key")).agg(
        F.collect_list("position._at").alias("_kept"))
    parts = keyed.withColumn("_lines", F.split("_text", "\n")).drop("_text")
    joined = parts.join(kept, parts["_id"].eqNullSafe(kept["_id"]) & (parts["_text_key"] == kept["_text_key"]), "left").select(
        "_row", "_lines", "_kept")
    blank = F.filter(F.transform("_lines", lambda x, i: F.when(F.trim(x) == "", i)), lambda i: i.isNotNull())
    stay = F.sort_array(F.concat(F.coalesce("_kept", F.array().cast("array<int>")), blank))
    text = F.array_join(F.transform(stay, lambda i: F.get(F.col("_lines"), i)), "\n")
    columns = [text.alias(c) if c == text_col else F.col("_row").getField(c).alias(c) for c in docs.columns
               if c not in ("lines", "lines_kept")]
    return joined.select(*columns, F.coalesce(F.size("_lines"), F.lit(0)).alias("lines"),
                         F.coalesce(F.size(stay), F.lit(0)).alias("lines_kept"))


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return dedupe_lines(read(spark, root, "documents").select("doc_id", "text"))
