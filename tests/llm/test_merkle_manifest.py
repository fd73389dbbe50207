import hashlib

from pyspark.sql import functions as F

from gridlens.llm.merkle_manifest import folded_root, prove_rows, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(digests, fanout):
    """The last node, and the siblings of each leaf on the way up to it."""
    nodes, proofs = [(d, [i]) for i, d in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        parents = []
        for start in range(0, len(nodes), fanout):
            run = [d for d, _ in nodes[start : start + fanout]]
            for slot, (_, leaves) in enumerate(nodes[start : start + fanout]):
                for leaf in leaves:
                    proofs[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            parents.append((sha("".join(run)), [i for _, leaves in nodes[start : start + fanout] for i in leaves]))
        nodes = parents
    return nodes[0][0], proofs


def expected(rows, fanout):
    """(group, id, leaf, subroot, root, proof) of each row, sorted."""
    groups = {}
    for group, row_id, text in rows:
        leaf = sha(written(row_id) + written(text))
        groups.setdefault(group, []).append((row_id is not None, row_id or 0, leaf, row_id))
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for *_, leaf, _ in sorted(groups[g])], fanout) for g in ordered}
    root, above = tree([trees[g][0] for g in ordered], fanout)
    return sorted(
        (str(g), str(row[3]), row[2], trees[g][0], root, proof + further)
        for g, further in zip(ordered, above, strict=True)
        for row, proof in zip(sorted(groups[g]), trees[g][1], strict=True)
    )


def test_manifest_equals_plain_python(spark):
    rows = [("en" if i % 3 else "de", i, f"text {i}") for i in range(60)]
    rows += [(None, 1, None), (None, None, ""), ("ß", 5, "é"), ("zh", 7, "x"), ("zh", 7, "x"), ("zh", 7, "y"), ("", 3, "\n")]
    table = spark.createDataFrame([(*row, "own", 1) for row in rows], "lang string, doc_id long, text string, Root string, place int")
    for fanout in (2, 8):
        proved = prove_rows(table.repartition(5).withColumn("leaf", row_digest(F.col("doc_id"), F.col("text"))), fanout=fanout)
        assert proved.columns == ["lang", "doc_id", "text", "Root", "place", "leaf", "subroot", "root_", "proof"]
        got = [(str(r.lang), str(r.doc_id), r.leaf, r.subroot, r.root_, [tuple(s) for s in r.proof]) for r in proved.collect()]
        assert sorted(got) == expected(rows, fanout)
        assert proved.filter(folded_root(F.col("leaf"), F.col("proof")) != F.col("root_")).count() == 0
        assert proved.filter(folded_root(F.sha2("leaf", 256), F.col("proof")) == F.col("root_")).count() == 0


def test_one_row_and_none(spark):
    table = spark.createDataFrame([("en", 1, "x")], "lang string, doc_id long, leaf string")
    row = prove_rows(table).first()
    assert (row.subroot, row.root, row.proof) == ("x", "x", [])
    assert prove_rows(table.limit(0)).count() == 0
