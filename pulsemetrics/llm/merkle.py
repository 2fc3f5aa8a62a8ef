"""A Merkle manifest of a table: one root digest that covers every row, and a proof per row.

Rows become leaves, and the leaves of a group (such as a source) a tree of their own; the
groups' subroots form the tree above them. A tree is built in aligned blocks. A block keeps
each of its levels as one string of hex digests, from which substrings of fixed width give
the inputs of parents and the siblings beside a node. Blocks end in one digest each, and
these digests are the leaves of the next tier, so no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemetrics.llm.batches import stored

#: Children of a node, and levels that a block spans (729 leaves).
FAN_OUT, LEVELS = 3, 6
BLOCK = FAN_OUT**LEVELS
#: Hex digits of a digest.
WIDTH = 64


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in turn: ``-`` for null, else the length in bytes, ``:``, the value."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def fold(digest: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf and the siblings on its ``path``."""
    return F.aggregate(
        path, F.col(digest) if isinstance(digest, str) else digest,
        lambda own, beside: F.sha2(F.concat(beside["left"], own.cast("binary"), beside["right"]), 256),
    )


def proof_digest(path: Column | str) -> Column:
    """SHA-256 of all siblings on a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"]).cast("string")), ""), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with position, counted from 0 in each tree, and n, the tree's number of nodes.

    Rows are dealt to tasks by ranges of (tree, order), so a large tree is spread over many
    tasks. Each task numbers its rows; what lies before them follows from counts per task.
    """
    keys = ["tree", *order]
    rows = stored(
        nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()),
        "merkle_order",
    ).withColumn("part", F.shiftright("row", 33))
    in_tree = Window.partitionBy("tree")
    before = in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        rows.groupBy("tree", "part")
        .agg(F.min("row").alias("first"), F.count("*").alias("rows"))
        .withColumn("skipped", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .withColumn("n", F.sum("rows").over(in_tree))
        .drop("rows")
    )
    position = F.col("row") - F.col("first") + F.col("skipped")
    return rows.join(runs, ["tree", "part"]).withColumn("position", position).drop("row", "part", "first", "skipped")


def _part(level: Column, start: Column, digests: Column | int) -> Column:
    """``digests`` digests of a level, from the one numbered ``start``; fewer at its end."""
    return F.substring(level, start * WIDTH + 1, digests * F.lit(WIDTH))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (WIDTH * FAN_OUT)).cast("int"))
    return F.array_join(F.transform(runs, lambda k: F.sha2(_part(level, k * FAN_OUT, F.lit(FAN_OUT)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of consecutive nodes: their rows, and all levels up to the block's one digest.

    Levels are kept as bytes of hex digits, in which a substring is found by its offset. A tree
    that fits into one block ends at its root; in a larger one, every block has all levels.
    """
    height = sum((F.when(F.col("n") > FAN_OUT**k, 1).otherwise(0) for k in range(LEVELS)), F.lit(0))
    leaves = F.array_join(F.transform("nodes", lambda x: x["digest"]), "").cast("binary")
    levels = F.aggregate(
        F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), height),
        F.array("level"),
        lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1)))),
    )
    return (
        nodes.groupBy("tree", "n", F.floor(F.col("position") / BLOCK).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("position", "digest", "item"))).alias("nodes"))
        .withColumn("level", leaves)
        .withColumn("levels", levels)
        .drop("level")
    )


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every tier, from the leaves on, and one (tree, position, digest) per tree."""
    largest = nodes.agg(F.max("n")).first()[0] or 1
    tiers = []
    while True:
        tiers.append(stored(_blocks(nodes), "merkle_blocks"))
        tops = tiers[-1].select(
            "tree",
            F.ceil(F.col("n") / BLOCK).alias("n"),
            F.col("block").alias("position"),
            F.element_at("levels", -1).cast("string").alias("digest"),
            F.lit(None).cast("int").alias("item"),
        )
        largest = -(-largest // BLOCK)
        if largest == 1:
            return tiers, tops.drop("n", "item")
        nodes = tops


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, position, digest, item, path, ...) of every node of the lowest tier.

    ``above`` holds (tree, position, path, ...) of the trees' roots; its further columns are
    handed down. Paths are joined to blocks, not to nodes.
    """
    for blocks in reversed(tiers):
        handed = [c for c in above.columns if c not in ("tree", "position", "path", "digest", "item")]
        joined = blocks.join(above.withColumnRenamed("position", "block").drop("digest", "item"), ["tree", "block"])
        below_top = F.slice("levels", F.lit(1), F.size("levels") - 1)

        def beside(level: Column, k: Column) -> Column:
            at = F.floor(F.col("position") % BLOCK / F.pow(F.lit(FAN_OUT), k)).cast("int")
            place = at % FAN_OUT
            return F.struct(
                _part(level, at - place, place).alias("left"),
                _part(level, at + 1, F.lit(FAN_OUT - 1) - place).alias("right"),
            )

        above = joined.select("tree", "path", "levels", *handed, F.inline("nodes")).withColumn(
            "path", F.concat(F.transform(below_top, beside), F.col("path"))
        ).drop("levels")
    return above


def build_manifest(
    docs: DataFrame,
    fields: list[str],
    group: str = "source",
    observed: dict[str, Column] | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """(id, leaf, observed_leaf, subroot, root, path) for every row of ``docs``.

    ``fields`` are the columns that a leaf covers. Within a group, leaves stand in the order
    of ``id_column``; groups stand in the order of their UTF-8 bytes. ``path`` lists the
    siblings (left, right) from the leaf to the root, so ``fold(leaf, path)`` is the root.
    ``observed`` gives values of fields as they are found now, such as a copy's texts;
    observed_leaf is the leaf of these values, and folds to the root only if nothing changed.

    A null group comes first, as do null ids. Rows that share an id are ordered by their
    leaves; rows alike in all fields have one leaf each. An empty table has no rows and no
    root. Texts are read once, and only digests are moved. Other columns are ignored.
    """
    now = {f: F.col(f) for f in fields} | (observed or {})
    leaves = stored(
        docs.select(
            # "" for null and a sign before other names: null first, and equal to itself in joins.
            F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
            leaf_digest(*(F.col(f) for f in fields)).alias("digest"),
            F.struct(F.col(id_column).alias("id"), leaf_digest(*(now[f] for f in fields)).alias("observed_leaf")).alias("item"),
            F.monotonically_increasing_id().alias("tie"),
        ),
        "merkle_leaves",
    )
    tiers, subroots = _climb(_numbered(leaves, ["item.id", "digest", "tie"]).drop("tie"))
    groups = subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("item"))
    group_tiers, root = _climb(_numbered(groups, ["item"]))
    no_path = F.array().cast("array<struct<left:binary,right:binary>>")
    top = root.select("tree", "position", no_path.alias("path"), F.col("digest").alias("root"))
    above = _descend(group_tiers, top).select(
        F.col("item").alias("tree"), F.lit(0).cast("long").alias("position"), "path", "root", F.col("digest").alias("subroot")
    )
    return _descend(tiers, above).select(
        F.col("item.id").alias(id_column), F.col("digest").alias("leaf"), "item.observed_leaf", "subroot", "root", "path"
    )
