"""A manifest of a corpus that proves single documents: a Merkle tree with three branches.

Each document is a leaf: the hash of its fields.  The documents of a source, by
id, form a tree; every three neighbouring nodes (the last ones may be fewer)
become their hash, until one is left.  The trees' tops, by source, form one more
tree, whose top is the root of the corpus.  A document's proof lists its
siblings on the way to the root.  It's written as text, one part per level
separated by "/", with "*" in place of the node itself: ``*b1c2../a0..*/..``.

Trees are cut into superblocks of ``BLOCK`` neighbouring nodes.  Each is first
reduced to its top.  The tops are far fewer; they get their own proofs in the
same way.  Then leaves and the proofs of the tops above them are cogrouped by
superblock, where one task finishes the leaves' proofs and follows them to the
root.  No group exceeds a superblock, whatever the size of its source.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.indexing import dense_index
from ..sources.sinks import materialize
from . import tables

BRANCHES = 3
#: Levels and nodes of a superblock.
DEPTH = 7
BLOCK = BRANCHES ** DEPTH

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODES = "tree long, at long, nodes long, digest string"


def leaf(text: str = "text") -> Column:
    """Hash of ``FIELDS``, each with its length in bytes; null is "-".

    ``text`` names the column to take the text from.
    """
    def part(name: str) -> Column:
        value = F.col(text if name == "text" else name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, FIELDS)), 256)


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(digests: list[str], nodes: int) -> list[list[str]]:
    """A superblock's nodes and what they become.

    A tree of no more ``nodes`` than one superblock ends when one is left.  In a
    larger one, each superblock goes through all levels, even a short last one.
    """
    found = [digests]
    while len(found) <= DEPTH and (nodes > BLOCK or len(found[-1]) > 1):
        last = found[-1]
        found.append([hashed("".join(last[i:i + BRANCHES])) for i in range(0, len(last), BRANCHES)])
    return found


def proofs(digests: list[str], nodes: int, above: str) -> list[str]:
    """A proof for each node of a superblock, given that of its top."""
    found = [above]
    for row in reversed(levels(digests, nodes)[:-1]):
        lower = []
        for i in range(len(row)):
            first, up = i - i % BRANCHES, found[i // BRANCHES]
            own = "".join(row[first:i]) + "*" + "".join(row[i + 1:first + BRANCHES])
            lower.append(f"{own}/{up}" if up else own)
        found = lower
    return found


def fold(digest: str, proof: str) -> str:
    """The root to which a leaf leads by a proof."""
    for level in proof.split("/") if proof else []:
        digest = hashed(level.replace("*", digest))
    return digest


def _top(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("at", kind="stable")
    tree, at, nodes = (int(rows[c].iloc[0]) for c in ("tree", "at", "nodes"))
    top = levels(list(rows.digest), nodes)[-1][0]
    return pd.DataFrame([(tree, at // BLOCK, -(-nodes // BLOCK), top)], columns=["tree", "at", "nodes", "digest"])


def _reduced(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (``NODES`` and others), the tops of their superblocks, the tops
    of those, and so on to one node a tree."""
    found = [nodes]
    while len(found) == 1 or not found[-1].filter("nodes > 1").isEmpty():
        blocks = found[-1].select("tree", "at", "nodes", "digest").groupBy("tree", F.floor(F.col("at") / BLOCK))
        found.append(materialize(blocks.applyInPandas(_top, NODES), "subtree_tops"))
    return found


def _proved(reduced: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first of ``reduced`` with subroot, root and proof, given those of the last (``above``)."""
    def finished(rows: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("at", kind="stable"), tops.iloc[0]
        rows = rows.assign(subroot=top.subroot, root=top.root, proof=proofs(list(rows.digest), int(rows.nodes.iloc[0]), top.proof))
        if "received" in rows:
            rows["folded_root"] = list(map(fold, rows.received, rows.proof))
        return rows
    for nodes in reversed(reduced[:-1]):
        added = ["subroot", "root", "proof"] + ["folded_root"] * ("received" in nodes.columns)
        schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema] + [f"{name} string" for name in added])
        above = materialize(above.select("tree", "at", "subroot", "root", "proof"), "subtree_proofs")
        above = (nodes.groupBy("tree", F.floor(F.col("at") / BLOCK))
                 .cogroup(above.groupBy("tree", "at")).applyInPandas(finished, schema))
    return above


def _leaves(docs: DataFrame, received: str) -> DataFrame:
    """Each document's leaf with its place among those of its source."""
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), leaf().alias("digest"), leaf(received).alias("received"),
                       source.alias("source"), F.col("doc_id").alias("order"))
    rows = rows.select("*", F.struct("source", "order", "digest").alias("place")).drop("order")
    rows = materialize(dense_index(rows, "place", "rank").drop("place"), "leaves")
    # The first leaf's rank names the tree: such ranks are in the order of the sources.
    sources = materialize(rows.groupBy("source").agg(F.min("rank").alias("tree"), F.count("*").alias("size")), "sources")
    return tables.join_groups(rows, sources, ["source"]).select(
        "tree", (F.col("rank") - F.col("tree")).alias("at"), F.col("size").alias("nodes"), "digest", "received", "doc_id")


def manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, folded_root) for each row of ``docs`` (``FIELDS``).

    ``received`` names a column with the text as it has arrived elsewhere.
    ``folded_root`` is where the proof leads from there: another root if the text
    has changed.  Sources and ids come in ascending order, nulls first; rows that
    repeat an id are ordered by their hash.  No rows give no manifest.
    """
    sources = _reduced(_leaves(docs, received))
    tops = materialize(dense_index(sources[-1].select("tree", "digest"), "tree", "place"), "source_tops")
    corpus = _reduced(tops.select(F.lit(0).cast("long").alias("tree"), F.col("place").alias("at"), F.lit(tops.count()).cast("long").alias("nodes"),
                                  "digest", F.col("tree").alias("source")))
    root = corpus[-1].select("tree", "at", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.lit("").alias("proof"))
    above = _proved(corpus, root).select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"),
                                         F.col("digest").alias("subroot"), "root", "proof")
    return _proved(sources, above).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("digest").alias("leaf"),
                                          "subroot", "root", "proof", "folded_root")
