"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a group, in the order of their ids, form a tree:
each run of eight neighbours becomes one parent until a single node, the group's
subroot, is left. The subroots form the top tree in the same way, and its last node is
the root of the whole table. Whoever holds the root can check one row with the
digests of its siblings on each level, without the other rows.

A tree is built in blocks of up to 512 neighbours, each of which gives the levels above
them up to one node; these nodes form the next blocks. So a few shuffles are enough for
any number of rows, and no group, level or tree is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabgate.llm.columns import stored

ARITY = 8
#: Nodes in a block at most.
BLOCK = 512
PATH = "array<struct<slot:int,run:array<binary>>>"


def digest(text: Column) -> Column:
    """The SHA-256 digest of a text's UTF-8 bytes, as binary."""
    return F.unhex(F.sha2(text, 256))


def digest_of_all(digests: Column) -> Column:
    """The digest of several digests, each written as lower-case hex text, one after another."""
    return digest(F.lower(F.array_join(F.transform(digests, F.hex), "")))


def leaf(*values: Column) -> Column:
    """The digest of a row's values, each as `size:text` with its size in bytes, or `-` for a null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*map(field, values)))


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """`rows` with `place`, their number from 0 within their tree, and `size`, its number of rows.

    Rows are sorted in ranges, and each range starts where the earlier ones of its tree end.
    """
    ranged = stored(rows.repartitionByRange(tree, *order).withColumn("range", F.spark_partition_id()), "ranges")
    whole = Window.partitionBy(tree)
    starts = ranged.groupBy(tree, "range").agg(F.count("*").alias("rows")).select(
        tree,
        "range",
        F.sum("rows").over(whole).alias("size"),
        (F.sum("rows").over(whole.orderBy("range")) - F.col("rows")).alias("first"),
    )
    within = F.row_number().over(Window.partitionBy(tree, "range").orderBy(*order)) - 1
    placed = ranged.withColumn("within", within).join(starts, [tree, "range"])
    return placed.select(*rows.columns, (F.col("first") + F.col("within")).alias("place"), "size")


def block_height(arity: int) -> int:
    """Levels that a block of up to `BLOCK` nodes has above them, one at least."""
    height = 1
    while arity ** (height + 1) <= BLOCK:
        height += 1
    return height


def runs_of(digests: Column, arity: int) -> Column:
    """An array in runs of `arity` neighbours; the last run may have fewer."""
    starts = F.sequence(F.lit(1), F.size(digests), F.lit(arity))
    return F.transform(starts, lambda start: F.slice(digests, start, F.lit(arity)))


def blocks_of(nodes: DataFrame, arity: int) -> DataFrame:
    """Neighbouring `nodes` (tree, place, size, digest, row) in blocks, each with the one node that follows from it.

    `levels` has the runs of digests on each level below that node. A tree of one node has no
    level above it, so it stays as it is. `place`, `size` and `digest` are those of the new node.
    """
    height = block_height(arity)
    width = arity**height
    node = F.struct((F.col("place") % width).cast("int").alias("slot"), "digest", "row")
    grouped = nodes.groupBy("tree", "size", F.floor(F.col("place") / width).alias("place")).agg(F.collect_list(node).alias("nodes"))
    blocks = grouped.withColumn("nodes", F.array_sort("nodes", lambda a, b: a["slot"] - b["slot"])).withColumn("digests0", F.col("nodes.digest"))
    for i in range(height):
        digests = F.col(f"digests{i}")
        blocks = blocks.withColumn(f"runs{i}", F.when(F.col("size") > arity**i, runs_of(digests, arity)))
        blocks = blocks.withColumn(f"digests{i + 1}", F.coalesce(F.transform(f"runs{i}", digest_of_all), digests))
    levels = F.filter(F.array(*[f"runs{i}" for i in range(height)]), lambda runs: runs.isNotNull())
    size = F.ceil(F.col("size") / width).alias("size")
    return blocks.select("tree", "place", size, F.col(f"digests{height}")[0].alias("digest"), "nodes", levels.alias("levels"))


def grow(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """The blocks of all trees from the leaves up; in the last table each tree is down to one node."""
    steps = [stored(blocks_of(leaves, arity), "blocks")]
    while not steps[-1].where("size > 1").isEmpty():
        nodes = steps[-1].select("tree", "place", "size", "digest", F.lit(0).alias("row"))
        steps.append(stored(blocks_of(nodes, arity), "blocks"))
    return steps


def with_paths(steps: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The leaves' `row` and `digest` with their `path`, and the columns of `above`.

    A path has a step for each level: the node's slot in its run and the run's digests.
    `above` has the path (tree, path) from each tree's last node on. Paths come down block by
    block, so that only one row for each block is joined and leaves get theirs last.
    """
    carried = [c for c in above.columns if c not in ("tree", "path")]
    width = arity ** block_height(arity)
    found = above.withColumn("place", F.lit(0).cast("bigint"))

    def path_from(slot: Column) -> Column:
        def step(runs: Column, level: Column) -> Column:
            at = F.floor(slot / F.pow(F.lit(arity), level)).cast("int")
            return F.struct((at % arity).alias("slot"), runs[F.floor(at / arity).cast("int")].alias("run"))

        return F.concat(F.transform("levels", step).cast(PATH), "path")

    for blocks in reversed(steps):
        nodes = F.transform("nodes", lambda node: F.struct(
            node["slot"].alias("slot"), node["digest"].alias("digest"), node["row"].alias("row"), path_from(node["slot"]).alias("path")))
        found = blocks.join(found, ["tree", "place"]).select("tree", "place", *carried, F.explode(nodes).alias("node"))
        found = found.select("tree", (F.col("place") * width + F.col("node.slot")).alias("place"), *carried, "node.digest", "node.row", "node.path")
    return found


def siblings(path: Column) -> Column:
    """The digests that prove a leaf: its siblings on every level, from the bottom up and from left to right."""
    return F.flatten(F.transform(path, lambda step: F.filter(step["run"], lambda d, i: i != step["slot"])))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings; the manifest's root if the row is unchanged."""

    def parent(digest: Column, step: Column) -> Column:
        return digest_of_all(F.transform(step["run"], lambda d, i: F.when(i == step["slot"], digest).otherwise(d)))

    return F.aggregate(path, leaf, parent)


def build_manifest(
    rows: DataFrame, fields: list[str], row_id: str, group: str, arity: int = ARITY, keep: list[str] | None = None
) -> DataFrame:
    """The manifest of `rows`: each row's id, `leaf`, `subroot`, `root` and `path`, with digests as binary.

    A leaf covers `fields`. Within a group, leaves follow `row_id`, and those with equal ids
    their own digests. Groups are ordered by the UTF-8 bytes of their value. Nulls come first
    in both orders. Columns named in `keep` are carried along. An empty table gives no rows.
    """
    carried = F.struct(F.col(row_id).alias("id"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(keep or [])])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), carried.alias("row"), leaf(*map(F.col, fields)).alias("digest")), "leaves")
    steps = grow(numbered(leaves.withColumn("id", F.col("row.id")), "tree", ["id", "digest"]), arity)

    subroots = steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest")
    top_steps = grow(numbered(subroots, "tree", ["row"]), arity)
    root = top_steps[-1].select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    above = with_paths(top_steps, root, arity).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return with_paths(steps, above, arity).select(
        F.col("row.id").alias(row_id),
        *[F.col(f"row.k{i}").alias(c) for i, c in enumerate(keep or [])],
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "path",
    )
