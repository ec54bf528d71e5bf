"""The document manifest against a tree built in one piece."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tidemark.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Top node, and for each node what is left and right of it in its run, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            start = i // 3 * 3
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 3])))
        nodes, at = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def check(spark, rows):
    """``rows``: (group, id, leaf text) triples, in any order."""
    rows = [(g, i, digest(text)) for g, i, text in rows]
    leaves = spark.createDataFrame(rows, "group string, id long, leaf string").withColumn("place", F.lit("kept"))
    got = manifest.build_manifest(leaves.repartition(5)).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((i is not None, i or 0, leaf) for h, i, leaf in rows if h == g) for g in groups}
    tops = {g: plain_tree([leaf for *_, leaf in tree]) for g, tree in trees.items()}
    root, upper = plain_tree([tops[g][0] for g in groups])
    expected = [
        (g, i if known else None, leaf, tops[g][0], root, path + upper[k])
        for k, g in enumerate(groups)
        for (known, i, leaf), path in zip(trees[g], tops[g][1], strict=True)
    ]
    found = [(r.group, r.id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert all(r.folded == root and r.place == "kept" for r in got)


def test_manifest_matches_a_plain_tree(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-(10**6), 10**12), 40) + list(range(32760, 32780))
    rows = [("a", i, str(i)) for i in ids] + [(None, 5, "x"), ("ü", -1, "y"), ("z", 2**62, "z"), ("Z", 3, "z")]
    check(spark, rows)


def test_last_array_of_a_larger_tree_keeps_its_levels(monkeypatch):
    monkeypatch.setattr(manifest, "SLOTS", 9)
    monkeypatch.setattr(manifest, "LEVELS", 2)
    nodes = manifest.pa.table({"tree": [0] * 4, "size": [13] * 4, "place": [12, 9, 11, 10], "leaf": list("dacb")})
    assert [len(level) for level in manifest._levels(nodes)] == [4, 2, 1]
    assert manifest._shrink(nodes).to_pylist() == [{"tree": 0, "size": 2, "place": 1, "leaf": digest(digest("a", "b", "c"), digest("d"))}]


def test_large_group_needs_a_second_round(spark):
    check(spark, [("big", i * 7, str(i)) for i in range(manifest.SLOTS + 5)] + [("small", 1, "x")])


def test_repeated_and_missing_ids_are_leaves_of_their_own(spark):
    check(spark, [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "w"), ("a", None, "n"), ("a", None, "m"), ("a", 2, "q"), ("b", 1, "x")])


def test_empty_manifest(spark):
    assert manifest.build_manifest(spark.createDataFrame([], "group string, id long, leaf string")).count() == 0


def test_leaf_hash_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, "é\n", None), (2, "-", "")], "a long, b string, c string")
    got = [r[0] for r in rows.orderBy("a").select(manifest.leaf_hash(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [digest("1:1", "3:é\n", "-"), digest("1:2", "1:-", "0:")]
