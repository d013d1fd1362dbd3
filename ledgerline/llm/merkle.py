"""A manifest that proves each document's place in a corpus by a tree of hashes.

Documents are leaves.  In every partition of the corpus (here: a language), runs of eight
nodes are hashed into one until a single node is left; the partitions' top nodes form a tree
of their own, whose top is the root.  A document's proof are the digests beside its path.

Proofs are gathered by pointer jumping.  Each node starts with a pointer to its parent and the
digests of its siblings.  Joining the nodes with themselves on the pointer doubles the distance
that each one covers and appends the ancestor's segment to the node's own, so the number of
joins grows with the logarithm of the tree's height.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ranking import numbered

WIDTH = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Name of the tree above the partitions; their own names start with a mark.
_TOP = ""
_STEPS = "array<struct<left: binary, right: binary>>"


def leaf_digest(**replaced: Column) -> Column:
    """Digest of a document's fields, each with its length, so that no two documents share one."""
    def part(name: str) -> Column:
        value = replaced.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*[part(name) for name in FIELDS]), 256)


def _node(tree: Column, level: int | Column, at: Column) -> Column:
    return F.struct(tree.alias("tree"), (F.lit(level) if isinstance(level, int) else level).cast("int").alias("level"),
                    at.cast("long").alias("at"))


def _grow(leaves: DataFrame, base: int) -> list[DataFrame]:
    """The runs of every level, the lowest first: ``tree``, ``level``, ``up`` (place of the parent), ``run``.

    ``leaves`` has ``tree``, ``at``, ``digest`` and ``item``, anything to keep with a leaf.  A tree
    ends with a run of one node that has no others beside it.
    """
    levels, nodes, level = [], leaves, base
    while True:
        runs = (nodes.groupBy("tree", F.floor(F.col("at") / WIDTH).cast("long").alias("up"))
                .agg(F.array_sort(F.collect_list(F.struct("at", "digest", "item"))).alias("run"))
                .withColumn("level", F.lit(level))
                .withColumn("top", (F.col("up") == 0) & (F.size("run") == 1))).checkpoint()
        levels.append(runs)
        if runs.where("not top").isEmpty():
            return levels
        nodes = runs.where("not top").select(
            "tree", F.col("up").alias("at"), F.sha2(F.array_join("run.digest", ""), 256).alias("digest"), F.lit(None).cast("string").alias("item"))
        level += 1


def _members(runs: DataFrame) -> DataFrame:
    """One row per node: itself, its parent as ``above``, and its siblings as the only step of ``steps``."""
    beside = F.struct(F.unhex(F.array_join(F.slice("run.digest", F.lit(1), F.col("pos")), "")).alias("left"),
                      F.unhex(F.array_join(F.slice("run.digest", F.col("pos") + 2, F.lit(WIDTH)), "")).alias("right"))
    own = _node(F.col("tree"), F.col("level"), F.col("col.at"))
    return (runs.select("*", F.posexplode("run"))
            .select(own.alias("node"), F.col("col.digest").alias("digest"), F.col("col.item").alias("item"),
                    F.when(F.col("top"), own).otherwise(_node(F.col("tree"), F.col("level") + 1, F.col("up"))).alias("above"),
                    F.when(F.col("top"), F.array().cast(_STEPS)).otherwise(F.array(beside)).alias("steps")))


def _jump(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Moves each row's pointer on to where the node it points to has got, with that node's steps."""
    reached = nodes.select(F.col("node").alias("__node"), F.col("above").alias("__above"), F.col("steps").alias("__steps"))
    return (rows.join(reached, F.col("above") == F.col("__node"), "left")
            .withColumn("above", F.coalesce("__above", "above"))
            .withColumn("steps", F.concat("steps", F.coalesce("__steps", F.array().cast(_STEPS))))
            .drop("__node", "__above", "__steps"))


def as_text(digests: Column) -> Column:
    """Digests as lowercase hexadecimal text, the form in which they are hashed."""
    return F.lower(F.hex(digests))


def fold(digest: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(steps, digest, lambda below, step: F.sha2(F.concat(as_text(step["left"]), below, as_text(step["right"])), 256))


def build_manifest(docs: DataFrame, partition: str = "lang", carried: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``leaf``, ``subroot``, ``root`` and its proof as ``steps``.

    ``docs`` needs the columns of documents.  Leaves are ordered by ``doc_id`` (null first),
    repeated ids by digest; partitions by their name's bytes, null first.  ``steps`` lists the
    digests left and right of the path, in binary form, from the leaf upwards; ``fold`` computes the
    root from them.  ``carried`` names further text columns to compute from a document and keep.  Other columns are
    ignored, and an empty table gives an empty manifest.
    """
    carried = carried or {}
    tree = F.coalesce(F.concat(F.lit(":"), F.col(partition).cast("string")), F.lit("-"))
    leaves = docs.select(tree.alias("tree"), leaf_digest().alias("digest"),
                         F.struct(F.col("doc_id"), *[c.alias(name) for name, c in carried.items()]).alias("item"))
    placed = numbered(leaves, [F.col("item.doc_id"), F.col("digest")], ["tree"], "at")
    levels = _grow(placed, 0)
    tops = reduce(DataFrame.unionByName, [runs.where("top").select(
        "tree", F.col("run")[0]["digest"].alias("digest"), _node(F.col("tree"), F.col("level"), F.lit(0)).alias("item"))
        for runs in levels])
    crown = _grow(numbered(tops, [F.col("item.tree")], name="at").withColumn("tree", F.lit(_TOP)), len(levels))
    peak = crown[-1].where("top").select(F.col("run")[0]["digest"]).first()

    # A partition's top node goes on as the leaf of the tree above.
    joints = _members(crown[0]).withColumn("node", F.col("item"))
    plain = [_members(runs.where("not top")) for runs in levels[1:]] + [_members(runs) for runs in crown[1:]]
    nodes = reduce(DataFrame.unionByName, [part.select("node", "above", "steps") for part in [joints, *plain]]).checkpoint()
    rows = _members(levels[0])
    height, covered = len(levels) + len(crown) - 1, 1
    while covered < height:
        # A pointer that has covered so many levels needs no node below them.
        upper = nodes.where(F.col("node.level") >= covered - 1)
        rows = _jump(rows, upper)
        covered *= 2
        if covered < height:
            nodes = _jump(upper, upper).checkpoint()
    tops = tops.select(F.col("tree").alias("__tree"), F.col("digest").alias("subroot"))
    return (rows.join(tops, F.col("node.tree") == F.col("__tree"))
            .select("item.doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(peak and peak[0]).alias("root"), "steps",
                    *[F.col("item")[name].alias(name) for name in carried]))
