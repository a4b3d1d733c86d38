"""Document archive jobs over ``doc_files`` (one row per file: path, name, extension, size,
modification time and extracted text as bytes).

The whole job is a scan and projections: decoding, cleaning, triage and dictionary matching are
regular-expression column expressions over one file's text, and only the per-reference and
per-pair tables need a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_folder
from quarry.sources.tables import read_table

# Part terms and the values that may follow them, as listed in the term dictionary.
PART_TERMS = ["belt", "housing", "valve seat", "gasket", "bracket", "rotor blade", "fan cowl", "seal ring"]
PART_VALUES = ["red", "blue", "titanium", "steel", "grade A", "grade B", "anodised", "cast"]

# Registry numbers: "01-", at least eight digits, then digits, x or hyphens.
REGISTRY_PATTERN = r"01-[0-9]{8,}[xX0-9-]+"
# Serial numbers: MSN, an optional colon, optional whitespace and digits.
MSN_PATTERN = r"MSN:?\s*[0-9]+"
READABLE_CHARS = 500
LIST_SEPARATOR = " , "


def _alternation(words: list[str]) -> str:
    return "|".join(w.replace(" ", "[ ]") for w in words)


def term_value_pattern() -> str:
    """A term at a word boundary, up to 2 spaces, an optional colon, up to 5 spaces, a value."""
    return rf"\b({_alternation(PART_TERMS)})[ ]{{0,2}}:?[ ]{{0,5}}({_alternation(PART_VALUES)})\b"


def term_span_pattern() -> str:
    """From a term over word characters, colons, commas and spaces to the last value followed by
    whitespace or the end, that whitespace included (case ignored)."""
    return (rf"(?i)\b(?:{_alternation(PART_TERMS)})\b[\p{{L}}\p{{N}}_:, ]+"
            rf"\b(?:{_alternation(PART_VALUES)})\b(?:\s|$)")


def dictionary_pattern() -> str:
    """Whole-word dictionary terms, longer terms tried first, case ignored."""
    ordered = sorted(PART_TERMS, key=lambda w: (-len(w), w))
    return rf"(?i)\b(?:{_alternation(ordered)})\b"


def decoded_text(content: str = "content") -> Column:
    """The content as text when it is valid UTF-8, else NULL."""
    text = F.col(content).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def sorted_distinct(c: Column) -> Column:
    return F.array_sort(F.array_distinct(F.coalesce(c, F.array().cast("array<string>"))))


def inventory(files: DataFrame, *carried: str) -> DataFrame:
    """PDF files with folder, triage status, cleaned text length and registry numbers, and the columns
    ``carried`` along."""
    pdf = files.where(F.lower(F.col("name")).endswith(".pdf"))
    text = decoded_text()
    cleaned = F.regexp_replace(text, "[^A-Za-z0-9-]+", " ")
    n_chars = F.length(cleaned).cast("long")
    status = F.when(text.isNull(), "Unreadable").when(n_chars > READABLE_CHARS, "Readable").otherwise("ToCheck")
    refs = F.when(text.isNull(), F.array().cast("array<string>")).otherwise(
        sorted_distinct(F.regexp_extract_all(cleaned, F.lit(REGISTRY_PATTERN), 0)))
    return pdf.select(
        "path", "name", F.element_at(F.split("path", "/"), -2).alias("folder"), status.alias("status"),
        F.when(text.isNotNull(), n_chars).alias("n_chars"), refs.alias("refs"), cleaned.alias("text"),
        F.when(F.col("content").isNull(), "no text extracted").when(text.isNull(), "text is not UTF-8").alias("err"), *carried)


def document_inventory(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One row per PDF file: folder, Readable / ToCheck / Unreadable status, cleaned length and
    registry numbers. The inventory and its counts by status are also written as CSV, to ``folder``
    or a new folder of this run."""
    inv = inventory(read_table(spark, root, "doc_files"))
    base = folder or run_folder(spark, "document_inventory")
    write_inventory(inv, f"{base}/inventory")
    inventory_summary(inv).coalesce(1).write.mode("overwrite").option("header", True).csv(f"{base}/summary")
    return inv.select(
        "path", "name", "folder", "status", "n_chars", "refs")


def write_inventory(inv: DataFrame, path: str) -> None:
    """Write the inventory as CSV with name, path, type (the status), refs, err (why a file is unreadable)
    and text."""
    inv.select("name", "path", F.col("status").alias("type"), F.array_join("refs", LIST_SEPARATOR).alias("refs"), "err", "text").write.mode("overwrite").option("header", True).csv(path)


def inventory_summary(inv: DataFrame) -> DataFrame:
    """File counts by status and by whether any registry number was found."""
    return inv.groupBy("status", (F.size("refs") > 0).alias("has_refs")).agg(
        F.count(F.lit(1)).cast("long").alias("files"))


def document_registry_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct registry number with the number of files carrying it."""
    inv = inventory(read_table(spark, root, "doc_files"))
    return inv.select(F.explode("refs").alias("ref")).groupBy("ref").agg(F.count(F.lit(1)).cast("long").alias("n_docs"))


def term_value_matches(files: DataFrame) -> DataFrame:
    """(path, term, value) for each non-overlapping term-value match in decodable text."""
    text = decoded_text()
    pat = F.lit(term_value_pattern())
    pairs = files.select("path", F.arrays_zip(F.regexp_extract_all(text, pat, 1).alias("term"),
                                              F.regexp_extract_all(text, pat, 2).alias("value")).alias("m"))
    return pairs.select("path", F.explode("m").alias("m")).select("path", "m.term", "m.value")


def document_term_values(spark: SparkSession, root: str) -> DataFrame:
    """Per file, each part term and value found together, with the number of matches."""
    matches = term_value_matches(read_table(spark, root, "doc_files"))
    return matches.groupBy("path", "term", "value").agg(F.count(F.lit(1)).cast("long").alias("n"))


def document_term_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per file, the distinct greedy phrases from a part term to the last reachable value."""
    files = read_table(spark, root, "doc_files")
    spans = sorted_distinct(F.regexp_extract_all(decoded_text(), F.lit(term_span_pattern()), 0))
    return files.select("path", spans.alias("spans")).where(F.size("spans") > 0)


def term_report(files: DataFrame) -> DataFrame:
    """The report as one projection of the files."""
    text = decoded_text()
    pattern = F.lit(term_value_pattern())
    pairs = F.zip_with(F.regexp_extract_all(text, pattern, 1), F.regexp_extract_all(text, pattern, 2),
                       lambda term, value: F.concat_ws(":", term, value))
    found = files.withColumn("terms", sorted_distinct(F.regexp_extract_all(text, F.lit(dictionary_pattern()), 0))).withColumn(
        "msn", sorted_distinct(F.regexp_extract_all(text, F.lit(MSN_PATTERN), 0))).withColumn("pairs", sorted_distinct(pairs))
    kept = inventory(found, "terms", "msn", "pairs").where(F.col("status").isin("Readable", "ToCheck"))
    return kept.select("path", "status", "terms", "refs", "msn", "pairs")


def document_term_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One row per readable PDF: dictionary terms, registry numbers, serial numbers and term-value
    pairs. Written as a table and as CSV, to ``folder`` or a new folder of this run, and read back."""
    base = folder or run_folder(spark, "document_term_report")
    report = term_report(read_table(spark, root, "doc_files"))
    write_term_report(report, f"{base}/table", f"{base}/csv")
    return spark.read.schema(report.schema).parquet(f"{base}/table")


def write_term_report(report: DataFrame, table_path: str, csv_path: str) -> None:
    """Write the report as a Parquet table and as CSV with lists joined by ' , '."""
    report.write.mode("overwrite").parquet(table_path)
    report = report.sparkSession.read.schema(report.schema).parquet(table_path)
    flat = report.select("path", "status", *[F.array_join(c, LIST_SEPARATOR).alias(c)
                                             for c in ("terms", "refs", "msn", "pairs")])
    flat.write.mode("overwrite").option("header", True).csv(csv_path)
