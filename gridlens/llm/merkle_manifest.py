"""A Merkle manifest of a table: one tree of digests per group, and one over all groups.

The rows of a group are put in order and become the leaves of its tree.
At every level the first node of each run of ``fanout`` siblings computes
the places of the others; an equijoin fetches them, and the first node
emits the parent.  One node is left per group at last, and the groups'
nodes form a tree in the same way.  The proof of a row is then built from
the top down: a run of siblings passes what leads from it to the root on to
the runs below, so long proofs are only made where the rows are.

With a row's leaf, its proof and the root alone, anyone can tell whether
the row is still what it was; :func:`folded_root` does so.

Defined cases: nulls in the id, the group or the content are values of their
own and come first in order.  Rows that repeat an id are told apart by their
leaf, and equal rows are leaves of their own.  A group of one row has that
leaf as its node, and one group alone gives the root.  An empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tools import free_name, stored

FANOUT = 8
_LINE_BITS = 33  # monotonically_increasing_id counts a partition's rows in its lower 33 bits


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way up give."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _placed(rows: DataFrame) -> DataFrame:
    """Rows (row, group, id, digest) with their tree, their place in it from 0, and its ``count`` of rows.

    The rows are sorted over many partitions, each of which has one row in
    the table of offsets, so no group is ever in one task.  Trees are
    numbered in the order of their groups.
    """
    order = ["group", "id", "digest"]
    lines = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("line", F.monotonically_increasing_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        lines.groupBy(F.shiftright("line", _LINE_BITS).alias("part"))
        .agg(F.count("*").alias("rows"))
        .select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    )
    numbered = lines.withColumn("part", F.shiftright("line", _LINE_BITS)).join(F.broadcast(offsets), "part")
    numbered = numbered.select(
        "row", "digest", F.struct("group").alias("group"), (F.col("offset") + F.col("line") % (1 << _LINE_BITS)).alias("at")
    )  # a struct is never null, so null groups can be joined
    trees = numbered.groupBy("group").agg(F.min("at").alias("tree"), F.count("*").alias("count"))
    return numbered.join(trees, "group").select("tree", (F.col("at") - F.col("tree")).alias("place"), "count", "digest", "row")


def _levels(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Runs of siblings from the leaves up, and the last node of each tree.

    A run stands at its parent's place.
    """
    levels, most = [], nodes.agg(F.max("count")).first()[0] or 1
    while most > 1:
        wanted = F.sequence("place", F.least(F.col("place") + fanout, F.col("count")) - 1)
        firsts = nodes.filter(F.col("place") % fanout == 0).select(
            "tree", "count", F.col("place").alias("first"), F.explode(wanted).alias("place")
        )
        in_order = F.sort_array(F.collect_list(F.struct("place", "digest")))
        runs = stored(
            firsts.join(nodes.select("tree", "place", "digest"), ["tree", "place"])
            .groupBy("tree", "count", "first")
            .agg(F.transform(in_order, lambda node: node["digest"]).alias("digests"))
            .select("tree", F.expr(f"first div {fanout}").alias("place"), "count", "digests")
        )
        levels.append(runs)
        # The only node of a tree goes up as it is, beside larger trees.
        parent = F.when(F.col("count") == 1, F.get("digests", F.lit(0))).otherwise(F.sha2(F.array_join("digests", ""), 256))
        nodes = runs.select("tree", "place", F.ceil(F.col("count") / fanout).alias("count"), parent.alias("digest"))
        most = -(-most // fanout)
    return levels, nodes


def _below(nodes: DataFrame, runs: DataFrame, fanout: int) -> DataFrame:
    """Nodes, or runs at their parents' places, with the proof from there to the root."""
    above = runs.select(
        "tree", F.col("place").alias("run"), (F.col("count") == 1).alias("alone"), F.col("digests").alias("siblings"), "proof", "subroot", "root"
    )
    slot = (F.col("place") % fanout).cast("int")
    step = F.struct(
        F.array_join(F.slice("siblings", F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice("siblings", slot + 2, F.lit(fanout)), "").alias("after"),
    )
    return (
        nodes.withColumn("run", F.expr(f"place div {fanout}"))
        .join(above, ["tree", "run"])
        .withColumn("proof", F.when(F.col("alone"), F.col("proof")).otherwise(F.concat(F.array(step), "proof")))
        .drop("run", "alone", "siblings")
    )


def _proved(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Leaves with their proofs; ``tops`` has what leads on from each tree (tree, proof, subroot, root)."""
    if not levels:
        return nodes.join(tops, "tree")
    runs = levels[-1].join(tops, "tree")
    for lower in reversed(levels[:-1]):
        runs = _below(lower, runs, fanout)
    return _below(nodes, runs, fanout)


def prove_rows(
    rows: DataFrame, leaf_col: str = "leaf", group_col: str = "lang", id_col: str = "doc_id", fanout: int = FANOUT
) -> DataFrame:
    """The rows with subroot (of their group), root and proof.

    ``leaf_col`` holds each row's digest (see :func:`row_digest`).  proof is
    an array with one entry per level, up to the root: the joined digests of
    the siblings ``before`` and ``after``.
    """
    leaves = _placed(
        rows.select(
            F.struct("*").alias("row"), F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest")
        )
    )
    levels, groups = _levels(leaves, fanout)
    group_nodes = _placed(groups.select(F.struct("tree").alias("row"), F.lit(0).alias("group"), F.col("tree").alias("id"), "digest"))
    group_levels, roots = _levels(group_nodes, fanout)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    tops = roots.select("tree", F.col("digest").alias("root"), nothing.alias("proof"), F.lit("").alias("subroot"))
    proved_groups = _proved(group_nodes, group_levels, tops, fanout).select(
        F.col("row.tree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"
    )
    proved = _proved(leaves, levels, stored(proved_groups), fanout)
    return proved.select("row.*", *[F.col(c).alias(free_name(rows, c)) for c in ("subroot", "root", "proof")])
