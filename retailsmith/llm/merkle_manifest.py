"""Merkle manifest of a dataset: one digest for each record, subset and dataset, with proofs.

Records are the leaves of one tree for each subset (a source, say); the tops of
these trees are the leaves of the dataset's tree.  Up to ``ARITY`` neighbours
share a parent, whose digest covers theirs.

Both sweeps over the trees are time-forward processing.  Nodes are labelled by
(level, tree, place), so children come before their parents.  A node never
looks for its children: each sends its digest ahead, addressed to the parent's
label, into an external priority queue.  The queue is Spark's shuffle, which
brings messages together by label, in order, and spills to disk.  All nodes of
one level are independent, so each step takes a whole level off the queue.
The second sweep runs in reverse: every node passes to its children what
stands above it in a proof, until the leaves have whole proofs.

No task holds more than the children of one node at a time, so a subset may
hold any share of the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailsmith.session import stored

ARITY = 16
DIGEST_CHARS = 64
# A proof: for each level, from the leaf up, the digests of the siblings before and after.
PROOF = "array<struct<before:string,after:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 (lowercase hex) of a record: each field as UTF-8 byte count, ``:`` and value, or ``-`` if null."""
    texts = (f.cast("string") for f in fields)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Rows (tree, digest, ...) with ``place``, their number within the tree in the given order, and ``n``, its size.

    Equal rows may swap places.  Rows are sorted by range, so a large tree is
    spread over many tasks; each task's share is then counted and shifted.
    """
    keys = ["tree", *order, "copy"]
    rows = rows.withColumn("copy", F.monotonically_increasing_id())
    rows = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("copy")
                  .withColumn("part", F.spark_partition_id()), "merkle-order").select("*", "_metadata.row_index")
    shares = rows.groupBy("tree", "part").agg(F.min("row_index").alias("first"), F.count("*").alias("share"))
    tree = Window.partitionBy("tree")
    before = F.sum("share").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shares = shares.select("tree", "part", (before - F.col("share") - F.col("first")).alias("shift"),
                           F.sum("share").over(tree).alias("n"))
    return stored(rows.join(shares, ["tree", "part"]).withColumn("place", F.col("row_index") + F.col("shift"))
                  .drop("part", "row_index", "shift"), "merkle-leaves")


def _upwards(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees, leaves first: (tree, place, n, digest, children), n being the level's size in the tree."""
    levels = [leaves]
    size = leaves.agg(F.max("n")).first()[0] or 0
    while size > 1:
        sent = levels[-1].filter("n > 1").select(
            "tree", F.floor(F.col("place") / ARITY).alias("parent"), F.ceil(F.col("n") / ARITY).alias("n"),
            F.struct("place", "digest").alias("message"))
        received = sent.groupBy("tree", "parent", "n").agg(F.array_sort(F.collect_list("message")).alias("messages"))
        nodes = received.select("tree", F.col("parent").alias("place"), "n",
                                F.array_join("messages.digest", "").alias("children"))
        levels.append(stored(nodes.withColumn("digest", F.sha2("children", 256)), "merkle-level"))
        size = -(-size // ARITY)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of each tree's last remaining node."""
    tops = levels[0].filter("n = 1").select("tree", "digest")
    for level in levels[1:]:
        tops = tops.unionByName(level.filter("n = 1").select("tree", "digest"))
    return tops


def _downwards(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``proof`` and ``top``; ``above`` holds (tree, proof, top): what follows each tree's top."""
    nodes = None
    for level in reversed(levels):
        passed = level.filter("n = 1").join(above, "tree")
        if nodes is not None:
            parents = nodes.select("tree", F.col("place").alias("parent"), F.col("children").alias("siblings"),
                                   F.col("proof").alias("rest"), "top")
            at = (F.col("place") % ARITY * DIGEST_CHARS).cast("int")
            step = F.struct(F.substring("siblings", F.lit(1), at).alias("before"),
                            F.substring("siblings", at + DIGEST_CHARS + 1, F.lit(ARITY * DIGEST_CHARS)).alias("after"))
            passed = passed.unionByName(
                level.filter("n > 1").withColumn("parent", F.floor(F.col("place") / ARITY))
                .join(parents, ["tree", "parent"])
                .withColumn("proof", F.concat(F.array(step), "rest")).drop("parent", "siblings", "rest"))
        nodes = passed
    return nodes


def merkle_manifest(records: DataFrame, digest: Column, key: str = "doc_id", subset: str = "source",
                    columns: list[str] | None = None) -> DataFrame:
    """(row, leaf, subroot, root, proof) of every record.

    ``digest`` is a record's leaf, 64 hex digits (see ``record_digest``).  Leaves ascend by ``key``
    within their ``subset``, subsets by UTF-8 bytes; nulls come first in both.
    ``row`` holds the given columns, or all, so that no name can clash.
    ``proof`` leads from the leaf to the root (see ``folded_root``).  Records
    with the same key are ordered by leaf, and repeated ones all stay.
    """
    # A null subset is the empty name, which no other can have.
    leaves = stored(records.select(
        F.coalesce(F.concat(F.lit("="), F.col(subset).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), digest.alias("digest"),
        F.struct(*(F.col(c) for c in columns or records.columns)).alias("row")), "merkle-digests")
    levels = _upwards(_placed(leaves, "key", "digest"))
    subsets = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("subset"), "digest")
    upper = _upwards(_placed(subsets, "subset"))
    root = _tops(upper).first()
    whole = leaves.sparkSession.createDataFrame([("", [], "")], f"tree string, proof {PROOF}, top string")
    above = _downwards(upper, whole).select(F.col("subset").alias("tree"), "proof", F.col("digest").alias("top"))
    return _downwards(levels, stored(above, "merkle-subsets")).select(
        "row", F.col("digest").alias("leaf"), F.col("top").alias("subroot"),
        F.lit(root and root.digest).cast("string").alias("root"), "proof")


def proof_text(proof: Column) -> Column:
    """The digests of a proof, from the leaf's siblings up to the root's children, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's if the record is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
