"""A Merkle manifest of a table of documents: proof that a row is part of it, unchanged.

Every row becomes a leaf, the SHA-256 of its fields.  The leaves of one source
form a tree in order of ``doc_id``: each run of ``ARITY`` consecutive nodes
becomes their hash until one node is left, the source's subroot.  The subroots, in order of
source, form the top tree in the same way, and its last node is the root.

The manifest is checkpointed every ``STEP`` levels; the levels between are
thrown away.  A proof lists the siblings on the way from a leaf to the
root.  To extract proofs, the missing levels of each aligned subtree are computed again from
its stored descendants, at most ``ARITY ** STEP`` of them, and dropped once the siblings are written.
So neither a tree nor a source is ever gathered in one task, however many rows a
source has, and the proofs of a subtree share all that lies above it.

Defined cases: a null field is written as ``-``, so it differs from an empty one; a null
source comes first and has a tree of its own; null ids come first in their
source, and rows with equal ids are ordered by their hashes; an empty table
has no proofs, and its root is the hash of nothing; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.row_keys import written_fields
from linkrank.operators.positions import with_positions
from linkrank.sources.staging import save_table
from linkrank.sources.tables import read_table

ARITY = 16
#: Levels from one checkpoint to the next.
STEP = 2
#: Stored nodes under one node of the next checkpoint.
SPAN = ARITY ** STEP
DIGEST_CHARS = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_PATH = "cast(array() as array<struct<left:string,right:string>>)"


def row_hash(fields: list[Column]) -> Column:
    """SHA-256 (hex) of fields, each written with its length in bytes."""
    return F.sha2(written_fields(fields), 256)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _runs(digests: Column) -> Column:
    """Each run of ``ARITY`` digests as one text."""
    return _bound(digests, lambda all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / ARITY).cast("int")),
                                                    lambda i: F.array_join(F.slice(all_, i * ARITY + 1, ARITY), "")))


def _parents(runs: Column, nodes: Column) -> Column:
    """Digests one level up, where the level of ``runs`` has ``nodes`` nodes; a last node stays as it is."""
    return F.when(nodes > 1, F.transform(runs, lambda r: F.sha2(r, 256))).otherwise(runs)


def _levels_up(nodes: Column, levels: int) -> Column:
    """Nodes that a tree has ``levels`` levels above one with ``nodes``."""
    for _ in range(levels):
        nodes = F.ceil(nodes / ARITY)
    return nodes.cast("long")


def _subtrees(nodes: DataFrame, kept: list[str]) -> DataFrame:
    """``tree, size, pos, members``: the stored nodes under each node of the next checkpoint, in order."""
    return (nodes.groupBy("tree", "size", F.floor(F.col("pos") / SPAN).cast("long").alias("pos"))
            .agg(F.array_sort(F.collect_list(F.struct("pos", "digest", *kept))).alias("members")))


def _next_checkpoint(nodes: DataFrame) -> DataFrame:
    digests = F.transform("members", lambda m: m["digest"])
    for level in range(STEP):
        size = _levels_up(F.col("size"), level)
        digests = _bound(_runs(digests), lambda runs: _parents(runs, size))
    return (_subtrees(nodes, []).select("tree", "size", "pos", F.get(digests, F.lit(0)).alias("digest"))
            .withColumn("size", _levels_up(F.col("size"), STEP)))


def _checkpoints(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """The stored levels of all trees, from the leaves to the one node that is left of each."""
    levels = [leaves]
    while largest > 1:
        levels.append(save_table(_next_checkpoint(levels[-1]), "manifest_level"))
        largest = -(-largest // SPAN)
    return levels


def _with_paths(nodes: DataFrame, above: DataFrame, kept: list[str]) -> DataFrame:
    """``tree, pos, digest, path, subroot`` and ``kept`` of stored nodes, from the paths of the checkpoint above."""

    def siblings(runs: Column, at: Column, size: Column) -> Column:
        run, place = F.get(runs, F.floor(at / ARITY).cast("int")), at % ARITY * DIGEST_CHARS
        pair = F.struct(F.substring(run, F.lit(1), place).alias("left"),
                        F.substring(run, place + DIGEST_CHARS + 1, F.lit(ARITY * DIGEST_CHARS)).alias("right"))
        return F.when(size > 1, F.array(pair)).otherwise(F.expr(NO_PATH))

    def climb(runs: Column, level: int, path: Callable[[Column], Column]) -> Column:
        """Members with their siblings from ``level`` on; ``path`` gives those below."""
        size = _levels_up(F.col("size"), level)
        own = lambda i: F.concat(path(i), siblings(runs, F.floor(i / ARITY ** level).cast("int"), size))
        if level == STEP - 1:
            return F.transform("members", lambda m, i: F.struct(m.alias("node"), F.concat(own(i), F.col("above")).alias("path")))
        return _bound(_runs(_parents(runs, size)), lambda up: climb(up, level + 1, own))

    members = _bound(_runs(F.transform("members", lambda m: m["digest"])), lambda runs: climb(runs, 0, lambda i: F.expr(NO_PATH)))
    upper = above.select("tree", "pos", F.col("path").alias("above"), "subroot")
    return (_subtrees(nodes, kept).join(upper, ["tree", "pos"])
            .select("tree", "subroot", F.explode(members).alias("m"))
            .select("tree", "m.node.pos", "m.node.digest", "m.path", "subroot", *[f"m.node.{c}" for c in kept]))


@dataclass
class Manifest:
    """``levels``: stored nodes ``tree, size, pos, digest`` of the sources' trees, leaves first; ``top``: those of the top tree."""

    levels: list[DataFrame]
    top: list[DataFrame]
    root: str
    carried: list[str]

    def proofs(self, only: Column | None = None) -> DataFrame:
        """``digest, path, subroot`` and the carried columns of each leaf, or of those for which ``only`` holds.

        ``path`` has one ``(left, right)`` per level on the way to the root:
        the joined digests of the siblings before and after.
        """
        above = self.top[-1].select("tree", "pos", "digest", F.expr(NO_PATH).alias("path"), F.lit("").alias("subroot"))
        for nodes in reversed(self.top[:-1]):
            above = _with_paths(nodes, above, [])
        above = above.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "digest", "path", F.col("digest").alias("subroot"))
        levels = list(self.levels)
        if only is not None:
            place = [F.col("tree"), F.floor(F.col("pos") / SPAN).alias("_subtree")]
            wanted = levels[0].where(only).select(*place).distinct()
            levels[0] = levels[0].withColumn("_subtree", place[1]).join(wanted, ["tree", "_subtree"], "left_semi").drop("_subtree")
        if len(levels) == 1:
            found = levels[0].join(above.drop("digest"), ["tree", "pos"])
        for nodes in reversed(levels[:-1]):
            found = above = _with_paths(nodes, above, self.carried if nodes is levels[0] else [])
        found = found if only is None else found.where(only)
        return found.select("digest", "path", "subroot", *self.carried)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings of its path lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def build_manifest(leaves: DataFrame) -> Manifest:
    """Manifest of ``leaves`` (``source, doc_id, digest``); other columns are carried to the proofs.

    ``leaves`` has to be stored: it is read more than once.
    """
    carried = [c for c in leaves.columns if c not in ("source", "digest")]
    first = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "digest")]
    placed = with_positions(leaves, first, "_place")
    sizes = placed.groupBy("source").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("size"))
    trees = save_table(with_positions(sizes, first[:1], "_tree").select("source", "_first", "size", (F.col("_tree") - 1).alias("tree")), "manifest_trees")
    count, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    own = trees.withColumnRenamed("source", "_source")
    stored = save_table(placed.join(own, F.col("source").eqNullSafe(F.col("_source")))
                        .select("tree", "size", (F.col("_place") - F.col("_first")).alias("pos"), "digest", *carried), "manifest_leaves")
    levels = _checkpoints(stored, largest)
    subroots = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), F.col("tree").alias("pos"), "digest")
    top = _checkpoints(subroots, count)
    last = top[-1].select("digest").first()
    return Manifest(levels, top, last.digest if last else hashlib.sha256().hexdigest(), carried)


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Each document's leaf and proof, and whether a copy of it still leads to the manifest's root.

    In the copy of one document in five, the letters A-Z of the text are lower-cased,
    as a careless rewrite of the data might do; the proof tells it unless nothing changed.
    """
    docs = read_table(spark, root, "documents")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rewritten = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select("source", "doc_id", row_hash([F.col(c) for c in FIELDS]).alias("digest"),
                         F.when(rewritten, row_hash([lowered if c == "text" else F.col(c) for c in FIELDS])).alias("copy"))
    manifest = build_manifest(save_table(leaves, "leaves"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return (manifest.proofs()
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"),
                    F.sha2(siblings, 256).alias("proof_sha256"), fold(F.coalesce("copy", "digest"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
