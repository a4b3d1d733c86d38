"""A manifest of hashes by which any row of a data set can be checked alone.

Rows are leaves of one tree per partition of the data set (such as its sources), and the roots of these trees
are leaves of a last one. Every 16 consecutive nodes have the hash of their joined digests as parent, until one
is left. Digests are lower-case hexadecimal SHA-256, joined as text.

A builder takes 256 consecutive nodes, an aligned subtree, and appends each node to its log once it is complete:
16 leaves, their parent, the next 16 leaves and so on. The place of any node in this postorder follows from the
sizes of the subtrees before it, so a proof reads a leaf's siblings from the log without a search. The builders'
own roots are the nodes of the next round, so no task ever holds more than one builder's log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.operators.ordering import ordered_position, string_sort_key

FANOUT = 16
BUILDER = FANOUT * FANOUT
_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column | str) -> Column:
    """The digest of a row: of each column ``-`` for null, or else the bytes of its value as text, a colon and
    the value. So no two different rows are hashed as the same text."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _parent(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _log(leaves: Column, size: Column) -> Column:
    """A builder's nodes in the order in which they are complete; ``size`` is the number of nodes in its tree,
    which says whether they have parents and grandparents."""
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(leaves) - 1) / FANOUT).cast("int")),
                       lambda i: F.slice(leaves, i * FANOUT + 1, FANOUT))
    closed = F.transform(runs, lambda run: F.concat(run, F.array(_parent(run))))
    top = _parent(F.transform(closed, lambda run: F.element_at(run, -1)))
    return F.when(size == 1, leaves).when(size <= FANOUT, F.flatten(closed)).otherwise(F.concat(F.flatten(closed), F.array(top)))


def _siblings(log: Column, leaves: Column, level: int, index: Column) -> Column:
    """What is joined before and after the digest of node ``index`` of ``level`` to get its parent's.

    A node stands behind its last leaf and the nodes of lower levels that this leaf completes; before a
    leaf stand all leaves of lower number and a parent for every 16 of them.
    """
    width = FANOUT ** level

    def node(i: Column) -> Column:
        last = F.least((i + 1) * width, leaves) - 1
        return F.get(log, (last + F.floor(last / FANOUT) + level).cast("int"))

    first = (F.floor(index / FANOUT) * FANOUT).cast("int")
    end = F.least(first + FANOUT - 1, F.floor((leaves - 1) / width)).cast("int")
    # an array of one binds the run, which would otherwise be read twice
    run = F.array(F.transform(F.sequence(first, end), node))
    return F.get(F.transform(run, lambda r: F.struct(
        F.array_join(F.slice(r, 1, index - first), "").alias("before"),
        F.array_join(F.slice(r, index - first + 2, FANOUT), "").alias("after"))), F.lit(0))


def _write_logs(nodes: DataFrame, path: str) -> DataFrame:
    """Build the trees over ``nodes`` (tree, number, size, digest, item), with one table of logs for each round of
    builders. A tree that is finished passes through later rounds unchanged. Returns ``(tree, digest)`` of the roots."""
    spark, rounds = nodes.sparkSession, 0
    while True:
        built = nodes.groupBy("tree", F.floor(F.col("number") / BUILDER).alias("builder")).agg(
            F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("number", "digest", "item"))).alias("members"))
        built.select("tree", "builder", "size", F.col("members.item").alias("items"),
                     _log(F.col("members.digest"), F.col("size")).alias("log")).write.parquet(f"{path}/{rounds}")
        logs, rounds = spark.read.parquet(f"{path}/{rounds}"), rounds + 1
        if (logs.agg(F.max("size")).first()[0] or 0) <= BUILDER:
            spark.range(1).select(F.lit(rounds).alias("rounds")).write.parquet(f"{path}/rounds")
            return logs.select("tree", F.element_at("log", -1).alias("digest"))
        nodes = logs.select("tree", F.col("builder").alias("number"), F.ceil(F.col("size") / BUILDER).alias("size"),
                            F.element_at("log", -1).alias("digest"), F.lit(None).cast("int").alias("item"))


def _read_proofs(spark: SparkSession, path: str, roots: DataFrame) -> DataFrame:
    """``(tree, number, item, digest, proof)`` of every leaf, and the other columns of ``roots``, which has ``tree``
    and the ``proof`` of its root."""
    above = roots.withColumn("number", F.lit(0).cast("long"))
    kept = [c for c in roots.columns if c not in ("tree", "proof")]
    for k in reversed(range(spark.read.parquet(f"{path}/rounds").first()[0])):
        above = above.select("tree", F.col("number").alias("builder"), "proof", *kept)
        logs = spark.read.parquet(f"{path}/{k}").join(above, ["tree", "builder"])
        log, size, n = F.col("log"), F.col("size"), F.size("items")

        def leaf(i: Column) -> Column:
            run = F.floor(i / FANOUT).cast("int")
            own = F.when(size == 1, F.array().cast(_PROOF)).when(size <= FANOUT, F.array(_siblings(log, n, 0, i))).otherwise(
                F.array(_siblings(log, n, 0, i), _siblings(log, n, 1, run)))
            return F.struct((F.col("builder") * BUILDER + i).alias("number"), F.get("items", i).alias("item"),
                            F.get(log, i + run).alias("digest"), F.concat(own, F.col("proof")).alias("proof"))

        above = logs.select("tree", *kept, F.inline(F.transform(F.sequence(F.lit(0), n - 1), leaf)))
    return above


def write_manifest(rows: DataFrame, path: str, digest: str = "digest", tree: str = "source", order: str = "doc_id") -> None:
    """Build the trees over ``rows`` and write their logs under ``path``, a new folder that all executors can reach.

    ``digest`` holds each row's hash, never null (see :func:`row_digest`). A tree's leaves stand by the number
    ``order``, null first; rows that repeat it stand by digest. Trees stand by name in byte order, null first; an
    empty name is a tree of its own. All columns of ``rows`` are kept and come back with the proofs, so leave out
    long ones. No rows give a manifest without a root.
    """
    # never null, and in the order of the names
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = stored(rows.select(name.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"),
                                F.struct(*rows.columns).alias("item")), "leaves")
    numbered = ordered_position(leaves, ["order", "digest"], by=["tree"], name="number", size_name="size")
    subroots = _write_logs(numbered, f"{path}/rows")
    trees = subroots.select(F.lit("").alias("all"), "digest", F.col("tree").alias("item"))
    numbered = ordered_position(trees, ["item"], by=["all"], bucket_key=string_sort_key(F.col("item")), name="number", size_name="size")
    _write_logs(numbered.withColumnRenamed("all", "tree"), f"{path}/trees").select("digest").write.parquet(f"{path}/root")


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """``(row, digest, subroot, root, proof)`` for every row of the manifest at ``path``.

    ``subroot`` is the root of the row's tree. ``proof`` lists, from the leaf upwards, what to join before and after a
    digest to get its parent's.
    """
    root = spark.read.parquet(f"{path}/root").select(F.lit("").alias("tree"), F.array().cast(_PROOF).alias("proof"), F.col("digest").alias("root"))
    trees = _read_proofs(spark, f"{path}/trees", root).select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _read_proofs(spark, f"{path}/rows", trees).select(F.col("item").alias("row"), "digest", "subroot", "root", "proof")


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to; the manifest's own if the row is unchanged."""
    return F.aggregate(proof, digest, lambda below, p: F.sha2(F.concat(p["before"], below, p["after"]), 256))
