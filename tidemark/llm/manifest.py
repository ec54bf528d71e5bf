"""A Merkle manifest of a document table: one root hash, and for each document a proof that it belongs to it.

Per group (source), documents in the order of their ids are the leaves of a tree in which every three
neighbours become one node; the groups' top nodes form another such tree above them. Neither the
documents nor their hashes are sorted to find a leaf's place:

- Each group keeps a bitmap of its ids, in parts of 32768 ids, merged from all tasks.
- A directory holds the number of ids before each part. A leaf's place is that number plus the count of
  lower bits in its part's bitmap.
- Leaves are put into arrays of 3^7 slots by their place. Each array shrinks to one node, seven levels at
  a time, and the way back down gives every leaf its siblings.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table
from tidemark.sources.writers import stage

FAN = 3
LEVELS = 7
SLOTS = FAN**LEVELS
PART_BITS = 15
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "struct<left:string,right:string>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text; ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def sums_before(rows: DataFrame, order: list[str], amount: Column, out: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows that sort before each row, NULLs first.

    Rows are split by range, each range sums up for itself, and only one total per range is brought together.
    """
    laid = stage(rows.withColumn("_n", amount).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    totals = laid.groupBy("_range").agg(F.sum("_n").alias("_total"))
    earlier = F.sum("_total").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("_range", F.coalesce(earlier, F.lit(0)).alias("_start"))
    within = F.sum("_n").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    placed = laid.withColumn("_within", F.coalesce(within, F.lit(0))).join(F.broadcast(starts), "_range")
    return placed.withColumn(out, F.col("_start") + F.col("_within")).drop("_n", "_range", "_start", "_within")


def _bits_before(bitmap: str, bit: Column) -> Column:
    """Number of set bits below ``bit`` in a bitmap column."""
    byte = F.shiftright(bit, 3).cast("int")
    here = F.conv(F.hex(F.substring(bitmap, byte + 1, F.lit(1))), 16, 10).cast("int")
    lower = F.element_at(F.array(*(F.lit((1 << k) - 1) for k in range(8))), (bit.bitwiseAND(7) + 1).cast("int"))
    return F.bitmap_count(F.substring(bitmap, F.lit(1), byte)) + F.bit_count(here.bitwiseAND(lower))


def place_leaves(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The place of every leaf in its group's tree, and the trees.

    ``leaves`` has ``group``, ``id`` and ``leaf``; other columns are kept. Rows get ``tree`` (the group's
    number), ``size`` (its leaves) and ``place``, trees ``group``, ``tree`` and ``size``. Numbers start at 0 and
    follow the order of groups and ids, NULL first; rows that share an id follow the order of their hashes.
    """
    part, bit = F.shiftright("id", PART_BITS), F.col("id").bitwiseAND((1 << PART_BITS) - 1)
    parts = leaves.select("group", part.alias("part"), bit.alias("bit")).groupBy("group", "part").agg(
        F.bitmap_construct_agg("bit").alias("bitmap"), F.count("*").alias("rows")
    )
    directory = sums_before(parts, ["group", "part"], F.col("rows"), "before")
    sizes = directory.groupBy("group").agg(F.min("before").alias("first"), F.sum("rows").alias("size"))
    trees = stage(sums_before(sizes, ["group"], F.lit(1), "tree"))
    parts = stage(
        directory.alias("d")
        .join(trees.alias("t"), F.col("d.group").eqNullSafe(F.col("t.group")))
        .select("d.group", "part", "bitmap", "tree", "size", (F.col("before") - F.col("first")).alias("before"), (F.bitmap_count("bitmap") == F.col("rows")).alias("clear"))
    )
    rows = leaves.withColumn("part", part).alias("l")
    same = F.col("l.group").eqNullSafe(F.col("p.group")) & F.col("l.part").eqNullSafe(F.col("p.part"))
    found = rows.join(parts.alias("p"), same).select("l.*", "tree", "size", "before", "clear", "bitmap")
    kept = [*leaves.columns, "tree", "size"]
    clear = found.filter("clear").select(*kept, (F.col("before") + _bits_before("bitmap", bit)).alias("place"))
    # Where ids repeat or are missing, bits can't tell rows apart; those parts are counted row by row.
    unclear = stage(sums_before(found.filter("not clear").drop("bitmap"), ["tree", "part", "id", "leaf"], F.lit(1), "_row"))
    firsts = unclear.groupBy("tree", F.col("part").alias("_part")).agg(F.min("_row").alias("_first"))
    counted = unclear.join(firsts.withColumnRenamed("tree", "_tree"), (F.col("tree") == F.col("_tree")) & F.col("part").eqNullSafe(F.col("_part")))
    return clear.unionByName(counted.select(*kept, (F.col("before") + F.col("_row") - F.col("_first")).alias("place"))), trees


def node_hash(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def _levels(nodes: pa.Table) -> list[list[str]]:
    """The nodes of one array of slots, by their place, and the levels above them.

    There are ``LEVELS`` levels if the tree has further arrays, else as many as lead to one node.
    """
    level = [""] * nodes.num_rows
    for place, leaf in zip(nodes["place"].to_pylist(), nodes["leaf"].to_pylist(), strict=True):
        level[place % SLOTS] = leaf
    levels, more = [level], nodes["size"][0].as_py() > SLOTS
    while len(levels) <= LEVELS if more else len(levels[-1]) > 1:
        levels.append([node_hash(levels[-1][i : i + FAN]) for i in range(0, len(levels[-1]), FAN)])
    return levels


def _shrink(nodes: pa.Table) -> pa.Table:
    """The one node that an array of slots becomes."""
    tree, size, place = (nodes[c][0].as_py() for c in ("tree", "size", "place"))
    top = {"tree": [tree], "size": [-(-size // SLOTS)], "place": [place // SLOTS], "leaf": _levels(nodes)[-1]}
    return pa.table(top, pa.schema([("tree", pa.int64()), ("size", pa.int64()), ("place", pa.int64()), ("leaf", pa.string())]))


def _siblings(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Each node's siblings, level by level: those in its array of slots, then those of the array's own node."""
    steps = [
        [("".join(level[i - i % FAN : i]), "".join(level[i + 1 : i - i % FAN + FAN])) for i in range(len(level))]
        for level in _levels(nodes)[:-1]
    ]
    higher = [(s["left"], s["right"]) for s in above["path"][0].as_py()]
    slots = [place % SLOTS for place in nodes["place"].to_pylist()]
    path = [step for slot in slots for step in [*(level[slot // FAN**k] for k, level in enumerate(steps)), *higher]]
    length = len(steps) + len(higher)
    sides = pa.StructArray.from_arrays([pa.array([s[k] for s in path], pa.string()) for k in (0, 1)], ["left", "right"])
    offsets = pa.array(range(0, len(path) + 1, length) if length else [0] * (len(slots) + 1), pa.int32())
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "row": nodes["row"], "path": pa.ListArray.from_arrays(offsets, sides)})


def prove(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """Siblings of every node up to its tree's top, and the tops.

    ``nodes`` has ``tree``, ``size``, ``place``, ``leaf`` and a struct ``row``; ``largest`` is the greatest size.
    The first result has ``tree``, ``place``, ``row`` and ``path``, the second ``tree`` and ``leaf``.
    """
    array = F.floor(F.col("place") / SLOTS)
    tops = stage(nodes.drop("row").groupBy("tree", array).applyInArrow(_shrink, "tree bigint, size bigint, place bigint, leaf string"))
    if largest > SLOTS:
        above, trees = prove(tops.withColumn("row", F.struct("place")), -(-largest // SLOTS))
    else:
        above, trees = tops.withColumn("path", F.array().cast(f"array<{STEP}>")), tops
    row = nodes.schema["row"].dataType.simpleString()
    paths = (
        nodes.groupBy("tree", array)
        .cogroup(above.select("tree", "place", "path").groupBy("tree", "place"))
        .applyInArrow(_siblings, f"tree bigint, place bigint, row {row}, path array<{STEP}>")
    )
    return paths, trees.select("tree", "leaf")


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Proof of every leaf: the given columns, ``subroot``, ``root`` and ``path``.

    ``leaves`` has ``group``, a bigint ``id``, ``leaf`` (a hash as text) and any further columns. ``path`` holds,
    level by level, the hashes to the left and to the right of the node in its run of three; see ``fold``.
    Groups and ids may be NULL and ids may repeat: each row is a leaf of its own. Given columns with the names of
    new ones are replaced. An empty table gives no rows.
    """
    given = F.struct(*(c for c in leaves.columns if c not in ("subroot", "root", "path")))
    placed, trees = place_leaves(stage(leaves.select("group", "id", "leaf", given.alias("row"))))
    placed = stage(placed.select("tree", "size", "place", "leaf", "row"))
    largest, n = trees.agg(F.max("size"), F.count("*")).first()
    paths, tops = prove(placed, largest or 0)
    subroots = stage(tops.select(F.lit(0).cast("bigint").alias("tree"), F.lit(n).alias("size"), F.col("tree").alias("place"), "leaf", F.struct("leaf").alias("row")))
    upper, root = prove(subroots, n)
    upper = stage(upper.select(F.col("place").alias("tree"), F.col("row.leaf").alias("subroot"), F.col("path").alias("upper")))
    return paths.join(upper, "tree").select(
        "row.*", "subroot", root.select("leaf").scalar().alias("root"), F.concat("path", "upper").alias("path")
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to: equal to the manifest's if the document is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaf, proof and check of every stored document, where half the documents have lost their line breaks."""
    docs = read_table(spark, base_dir, "documents")
    fields = {c: F.col(c) for c in FIELDS}
    changed = leaf_hash(*(fields | {"text": F.replace("text", F.lit("\n"), F.lit(""))}).values())
    lost = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.col("text").contains("\n")
    leaves = docs.select(F.col("source").alias("group"), F.col("doc_id").alias("id"), leaf_hash(*fields.values()).alias("leaf"), F.when(lost, changed).alias("changed"))
    proof = F.sha2(F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), ""), 256)
    folded = fold(F.coalesce("changed", "leaf"), F.col("path"))
    proved = build_manifest(leaves).select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof.alias("proof_sha256"), folded.alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
