"""A manifest that proves which rows belong to a dataset.

Rows are leaves of hash trees: every run of ``FANOUT`` nodes becomes the hash of
their concatenated digests, until one node is left. Each tree's leaves are dealt
in aligned blocks, and a block hashes its own subtree. Then all blocks exchange
their roots in rounds, as in a butterfly: in each round the blocks of ``FANOUT``
neighbouring subtrees that stand at the same place in them swap what they have,
and each hashes the common ancestor for itself. So after the last round every
block knows the siblings on its whole way up, and nothing is sent down again.

All of it are SQL expressions over digests of 64 hexadecimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelatlas.llm.tables import shared

FANOUT = 8
#: Levels that a block hashes for itself; it has up to FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 4
BLOCK = FANOUT**BLOCK_LEVELS


def row_digest(*columns: str | Column) -> Column:
    """The hash of a row: of each value its length in bytes, a colon and its text,
    or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str, path: str = "path") -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.expr(f"aggregate({path}, {leaf}, (node, p) -> sha2(concat(p.before, node, p.after), 256))")


def siblings_digest(path: str = "path") -> Column:
    """One hash of all siblings on a path, from the leaf upward, left to right."""
    return F.expr(f"sha2(array_join(transform({path}, p -> concat(p.before, p.after)), ''), 256)")


def _placed(leaves: DataFrame) -> DataFrame:
    """Add ``at``, the place of a leaf in its tree by key and digest, and ``leaves``, the tree's size."""
    ranged = shared(leaves.repartitionByRange("tree", "key", "node").withColumn("part", F.spark_partition_id()), "ranged-leaves")
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"))
    counts = counts.selectExpr("tree", "part", "sum(n) OVER (PARTITION BY tree ORDER BY part) - n AS before", "sum(n) OVER (PARTITION BY tree) AS leaves")
    numbered = ranged.selectExpr("*", "row_number() OVER (PARTITION BY tree, part ORDER BY key, node) - 1 AS local")
    return numbered.join(counts, ["tree", "part"]).withColumn("at", F.expr("before + local"))


def _blocks(leaves: DataFrame) -> DataFrame:
    """One row per block: its leaves in order and the levels of nodes above them."""
    height = " + ".join(f"int(max(leaves) > {FANOUT**h}L)" for h in range(21))
    blocks = _placed(leaves).groupBy("tree", F.expr(f"at div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "node", "row"))).alias("entries"), F.expr(height).alias("height"),
        F.expr(f"(max(leaves) - 1) div {BLOCK} + 1").alias("blocks"))
    blocks = blocks.withColumn("level0", F.expr("transform(entries, e -> e.node)"))
    for h in range(BLOCK_LEVELS):
        runs = f"sequence(0, (size(level{h}) - 1) div {FANOUT})"
        up = f"transform({runs}, i -> sha2(array_join(slice(level{h}, i * {FANOUT} + 1, {FANOUT}), ''), 256))"
        blocks = blocks.withColumn(f"level{h + 1}", F.expr(f"if(height > {h}, {up}, level{h})"))
    return shared(blocks, "leaf-blocks")


def _exchange(tops: DataFrame, level: int) -> DataFrame:
    """One round: blocks of neighbouring subtrees swap roots and hash their parent.

    A tree's last subtree may have fewer blocks than the others; each of them then
    also stands in for missing ones, so that every block meets all its siblings.
    """
    stride = FANOUT ** (level - BLOCK_LEVELS)
    last = f"(blocks - 1) div {stride}"
    tops = tops.selectExpr("*", f"block % {stride} AS own", f"block div {stride} % {FANOUT} AS digit", f"block div {stride * FANOUT} AS parent", f"if(block div {stride} = {last}, blocks - ({last}) * {stride}, {stride}) AS present")
    met = tops.withColumn("port", F.expr(f"explode(sequence(own, {stride - 1}L, present))"))
    met = met.withColumn("met", F.expr("collect_list(struct(digit, node)) OVER (PARTITION BY tree, parent, port)")).where("port = own")
    side = "array_join(transform(filter(sort_array(met), m -> m.digit {} digit), m -> m.node), '')"
    met = met.withColumn("step", F.expr(f"named_struct('before', {side.format('<')}, 'after', {side.format('>')})"))
    return met.selectExpr(
        "tree", "block", "blocks", "height", f"if(height > {level}, sha2(concat(step.before, node, step.after), 256), node) AS node",
        f"if(height > {level}, concat(path, array(step)), path) AS path")


def _prove(leaves: DataFrame, forest: bool) -> DataFrame:
    """Paths of leaves (tree, key, node, row), with ``forest`` on to the root of all trees."""
    blocks = _blocks(leaves)
    tops = blocks.selectExpr("tree", "block", "blocks", "height", f"level{BLOCK_LEVELS}[0] AS node", "cast(array() AS array<struct<before: string, after: string>>) AS path")
    for level in range(BLOCK_LEVELS, tops.agg(F.max("height")).first()[0] or 0):
        tops = _exchange(tops, level)
    tops = tops.select("tree", "block", F.col("node").alias("subroot"), "path")
    if forest:
        trees = _prove(tops.where("block = 0").selectExpr("'' AS tree", "tree AS key", "subroot AS node", "struct(tree) AS row"), forest=False)
        trees = trees.select("row.tree", F.col("subroot").alias("root"), F.col("path").alias("on"))
        tops = tops.join(trees, "tree").withColumn("path", F.concat("path", "on")).drop("on")
    steps = []
    for h in range(BLOCK_LEVELS):
        i = f"(i div {FANOUT**h})"
        steps.append(f"named_struct('before', array_join(slice(level{h}, {i} - {i} % {FANOUT} + 1, {i} % {FANOUT}), ''), "
                     f"'after', array_join(slice(level{h}, {i} + 2, {FANOUT - 1} - {i} % {FANOUT}), ''))")
    inside = f"slice(array({', '.join(steps)}), 1, least(height, {BLOCK_LEVELS}))"
    found = blocks.join(tops, ["tree", "block"]).withColumn("leaf", F.expr(f"explode(transform(entries, (e, i) -> named_struct('row', e.row, 'inside', {inside})))"))
    return found.select("leaf.row", "subroot", *(["root"] if forest else []), F.concat("leaf.inside", "path").alias("path"))


def merkle_manifest(rows: DataFrame, leaf: str = "leaf", tree_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Prove every row's place in the dataset.

    ``leaf`` names the column of row digests. The rows of each value of
    ``tree_col`` form a tree in the order of ``id_col``, null first, and of digests
    where ids repeat; the trees' roots, null first and then by their bytes, form the
    tree above. Returns the given columns, which must be sortable, with ``subroot``
    (root of the row's tree), ``root`` and ``path``: from the leaf to the root, the
    digests ``before`` and ``after`` each node in its run.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("1"), F.col(tree_col).cast("string")), F.lit("0")).alias("tree"), F.col(id_col).alias("key"), F.col(leaf).alias("node"), F.struct("*").alias("row"))
    return _prove(leaves, forest=True).select("row.*", "subroot", "root", "path")
