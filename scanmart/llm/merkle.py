"""Merkle manifest of a table: one hash that stands for all rows, and a short proof for each.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last tree above
them. Parents are made level by level: conditional aggregates spread the children of each parent
into one column per slot, the concatenated columns hash to the parent, and the columns without a
child's own slot are that child's siblings. On the way down every node gets the siblings of all
its ancestors, so a row can be checked against the root without reading any other row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmart.config import checkpointed
from scanmart.operators.numbering import number_rows

FANOUT = 8
MAX_BROADCAST_TREES = 100_000  # one small row each
PATH = "array<struct<left: string, right: string>>"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values in lower-case hex.

    Each value is written as its length in UTF-8 bytes, a colon and its text; null is '-'. So no two
    different rows are written alike.
    """
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that follows from a leaf and its path; equal to the manifest's if the row is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]).cast("binary"), 256))


def path_digest(path: str | Column = "path") -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and from left to right."""
    siblings = F.transform(path, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(siblings, "").cast("binary"), 256)


def _parents(nodes: DataFrame, child: str, digest: str) -> DataFrame:
    """Parents of (tree, width, place, child): their children by slot, and their own hash.

    width is the number of nodes of the tree's level. A lone node is its own parent.
    """
    slot = F.col("place") % FANOUT
    spread = [F.first(F.when(slot == i, F.col(child)), ignorenulls=True).alias(f"slot{i}") for i in range(FANOUT)]
    hashes = F.concat_ws("", *(F.col(f"slot{i}{digest}") for i in range(FANOUT)))
    return nodes.groupBy("tree", "width", F.floor(F.col("place") / FANOUT).alias("parent")).agg(*spread).withColumn(
        "hash", F.when(F.col("width") == 1, F.col(f"slot0{digest}")).otherwise(F.sha2(hashes.cast("binary"), 256))
    )


def _children(parents: DataFrame, digest: str) -> DataFrame:
    """Children of parents with a path, each with its own siblings before its parent's path."""
    names = [F.col(f"slot{i}{digest}") for i in range(FANOUT)]
    entries = [
        F.struct(
            (F.col("parent") * FANOUT + i).alias("place"), F.col(f"slot{i}").alias("child"),
            F.concat(
                F.when(F.col("width") > 1, F.array(F.struct(
                    F.concat_ws("", F.lit(""), *names[:i]).alias("left"), F.concat_ws("", F.lit(""), *names[i + 1:]).alias("right")
                ))).otherwise(F.array().cast(PATH)),
                F.col("path"),
            ).alias("path"),
        )
        for i in range(FANOUT)
    ]
    children = parents.select("tree", "subroot", F.explode(F.array(*entries)).alias("entry"))
    return children.select("tree", "subroot", "entry.*").where("child is not null")


def _nodes(parents: DataFrame) -> DataFrame:
    """Parents as the nodes of their level."""
    return parents.select("tree", F.ceil(F.col("width") / FANOUT).alias("width"), F.col("parent").alias("place"), "hash")


def _climb(nodes: DataFrame, widest: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels above the nodes, and the top node of every tree."""
    levels = []
    while widest > 1:
        levels.append(checkpointed(_parents(nodes, "hash", "")))
        nodes, widest = _nodes(levels[-1]), -(-widest // FANOUT)
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Paths of the nodes under the levels, from those of the trees' tops (tree, place, subroot, path)."""
    for level in reversed(levels):
        above = level.join(tops.withColumnRenamed("place", "parent"), ["tree", "parent"])
        tops = _children(above, "").drop("child")
    return tops


def merkle_manifest(rows: DataFrame, tree: str, order: Sequence[str], digest: str) -> DataFrame:
    """Add subroot, root and path to every row.

    ``digest`` names the column with the row's hash (see row_digest), ``tree`` the group whose rows form
    one tree, ordered by ``order`` and then by hash. path lists the siblings at every level, up to the
    root. Groups are ordered by name, null first. Repeated rows are leaves of their own; rows with
    nulls in the order come first; an empty table gives no rows. Columns named subroot, root or path
    are replaced; all others stay.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = rows.select(
        F.col(tree).alias("group"), F.struct(*order).alias("order"), F.struct(F.col(digest).alias("hash"), F.struct(*kept).alias("row")).alias("leaf")
    )
    leaves = number_rows(checkpointed(leaves), [F.col("group"), F.col("order"), F.col("leaf.hash")], "number")
    groups = checkpointed(leaves.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("width")))
    count, widest = groups.agg(F.count("*"), F.max("width")).first()
    known = F.broadcast(groups) if count <= MAX_BROADCAST_TREES else groups
    placed = leaves.join(known.withColumnRenamed("group", "own"), F.col("group").eqNullSafe(F.col("own"))).select(
        "tree", "width", (F.col("number") - F.col("tree")).alias("place"), "leaf"
    )
    lowest = checkpointed(_parents(placed, "leaf", ".hash"))
    levels, tops = _climb(_nodes(lowest), -(-(widest or 0) // FANOUT))

    tops = checkpointed(tops.select("tree", F.col("hash").alias("subroot")))
    above = number_rows(tops, [F.col("tree")], "number").select(
        F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("width"), (F.col("number") - 1).alias("place"),
        F.col("subroot").alias("hash"), F.col("tree").alias("own"),
    )
    upper, root = _climb(above.drop("own"), count)
    root = (root.first() or {"hash": None})["hash"]
    start = root_path(above.sparkSession)
    paths = _descend(upper, start).select("place", "path")
    starts = above.join(paths, "place").select(F.col("own").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("hash").alias("subroot"), "path")
    found = _children(lowest.join(_descend(levels, starts).withColumnRenamed("place", "parent"), ["tree", "parent"]), ".hash")
    return found.select("child.row.*", "subroot", F.lit(root).alias("root"), "path")


def root_path(spark) -> DataFrame:
    """The last tree's top, which has no siblings."""
    return spark.range(1).select(
        F.lit(0).cast("long").alias("tree"), F.lit(0).cast("long").alias("place"), F.lit("").alias("subroot"), F.array().cast(PATH).alias("path")
    )
