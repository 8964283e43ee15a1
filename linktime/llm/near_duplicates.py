"""Find near-duplicate documents by their word shingles.

Two documents are linked when the Jaccard similarity of their sets of shingles
reaches a threshold.  Documents with equal sets become one node first.  MinHash
signatures, cut into bands, propose candidates: nodes that share a band's key.
Candidates are verified in two steps.  Signatures are compared batch by batch,
and a pair is dropped as soon as the posterior probability that its similarity
reaches the threshold falls below ``MISS``.  Survivors are confirmed on their
full sets.

A group of similar texts isn't compared pair by pair at first: every node is
held against one hub per shared band.  Only bands whose nodes then still lie in
different components are compared fully, in blocks of bounded size that return
a spanning set of links, not all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from . import tables

WIDTH, SIMILARITY = 5, 0.8
#: A pair at the threshold shares a band with probability 1 - 5e-6.
BANDS, ROWS = 40, 6
BATCH = 30
MISS = 1e-6
#: Nodes of a band that are compared at a time, and shingles that they hold.
BLOCK, BLOCK_SHINGLES = 1000, 4_000_000
#: Most ids (8 bytes each) that are sent to every task.
SENT_IDS = 2_000_000

FEATURES = "doc_id long, n_shingles long, node binary, signature binary, bands array<long>"


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; A-Z count as a-z.

    Fewer words than ``width`` are one shingle; no words give none.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) < width:
        found = {xxhash.xxh3_64_intdigest(b" ".join(words))} if words else set()
    else:
        found = {xxhash.xxh3_64_intdigest(b" ".join(s)) for s in zip(*(words[i:] for i in range(width)))}
    return np.sort(np.fromiter(found, np.uint64, len(found)))


def node_of(found: np.ndarray) -> bytes | None:
    import xxhash

    return xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None


def minhash(found: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of BANDS * ROWS hash functions."""
    rng = np.random.default_rng(20_030)
    factors, shifts = rng.integers(0, 2 ** 64, (2, BANDS * ROWS), np.uint64)
    least = np.full(BANDS * ROWS, 2 ** 64 - 1, np.uint64)
    for i in range(0, len(found), 2048):
        np.minimum(least, (found[i:i + 2048, None] * (factors | np.uint64(1)) + shifts).min(0), out=least)
    return least


def _features(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    odd = np.random.default_rng(20_031).integers(0, 2 ** 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
    for docs in batches:
        rows = []
        for doc_id, text in zip(docs.doc_id, docs.text):
            found = shingles(text, width)
            node, signature, bands = node_of(found), None, None
            if node:
                least = minhash(found)
                # One byte of each value is enough to compare signatures.
                signature = ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)).astype(np.uint8).tobytes()
                bands = (least.reshape(BANDS, ROWS) * odd).sum(1, dtype=np.uint64).view(np.int64)
            rows.append((doc_id, len(found), node, signature, bands))
        out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "node", "signature", "bands"])
        yield out.astype({"doc_id": "Int64"})


def least_matches(similarity: float) -> list[int]:
    """For each count of compared batches, the fewest equal values with which
    the similarity may still reach the threshold.

    With a uniform prior, P(s >= t | m of n equal) is the probability of at
    most m successes in n + 1 trials of chance t.  Bytes of different values
    are equal once in 256 times.
    """
    t = similarity + (1 - similarity) / 256

    def fewest(n: int) -> int:
        total = 0.0
        for m in range(n + 1):
            total += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
            if total >= MISS:
                return m
        return n
    return [fewest(n) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]


def may_reach(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which rows of two signature matrices survive all batches."""
    alive, equal = np.arange(len(a)), np.zeros(len(a), int)
    for k, need in enumerate(least_matches(similarity)):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal[alive] += (a[alive, part] == b[alive, part]).sum(1)
        alive = alive[equal[alive] >= need]
    out = np.zeros(len(a), bool)
    out[alive] = True
    return out


def matrix(signatures) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), BANDS * ROWS)


def linked(a: bytes, b: bytes, similarity: float) -> bool:
    """Exact test on two sorted sets."""
    n, m = len(a) // 8, len(b) // 8
    if min(n, m) < similarity * max(n, m) - 1e-9:
        return False
    both = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
    return 100 * both >= round(100 * similarity) * (n + m - both)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b).

    Each round points every component at the smallest one next to it, follows
    the pointers twice, and keeps the links between what is left.
    """
    links = materialize(links.distinct(), "links")
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        near = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("b")), "pointers")
        twice = materialize(near.alias("x").join(near.alias("y"), F.col("x.b") == F.col("y.a"))
                            .select(F.col("x.a").alias("old"), F.col("y.b").alias("new")), "pointers")
        labels = materialize(labels.join(twice, F.col("component") == F.col("old"), "left")
                             .select("node", F.coalesce("new", "component").alias("component")), "components")
        ends = [twice.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}")) for c in ("a", "b")]
        links = materialize(links.join(ends[0], "a").join(ends[1], "b").filter("new_a != new_b")
                            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "links")
    return labels


def _hub_links(members: DataFrame, nodes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between each node and the hubs of its bands."""
    @F.pandas_udf("boolean")
    def survives(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(may_reach(matrix(a), matrix(b), similarity))

    @F.pandas_udf("boolean")
    def confirmed(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([linked(x, y, similarity) for x, y in zip(a, b)], dtype=bool)

    def ends(df: DataFrame, column: str) -> list[DataFrame]:
        return [df.select(F.col("node").alias(c), F.col(column).alias(f"of_{c}")) for c in ("a", "b")]
    pairs = members.select(F.col("hub").alias("a"), F.col("node").alias("b")).filter("a != b").distinct()
    a, b = ends(nodes, "signature")
    pairs = materialize(pairs.join(a, "a").join(b, "b").filter(survives("of_a", "of_b")).select("a", "b"), "candidates")
    a, b = ends(sets, "shingles")
    return pairs.join(a, "a").join(b, "b").filter(confirmed("of_a", "of_b")).select("a", "b")


def _blocks(members: DataFrame) -> DataFrame:
    """Deal each band's nodes into blocks, and each node into every pair of
    blocks that has its own."""
    count = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("held") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.hash("node"), count)
    rows = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
    return rows.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other")


def _rest_links(members: DataFrame, nodes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between components within a band, as many as it takes to join them.

    Two nodes that share several bands are compared in the first of them only.
    """
    keys = ["band", "at", "i", "j"]

    def pairs_of(row) -> tuple[np.ndarray, np.ndarray]:
        component = np.unique([bytes(c) for c in row.component], return_inverse=True)[1]
        a, b = np.triu_indices(len(component), 1)
        own = np.asarray(row.own)
        apart = (component[a] != component[b]) & ((row.i == row.j) | (own[a] != own[b]))
        a, b = a[apart], b[apart]
        held = matrix(row.signature)
        alive = np.concatenate([np.zeros(0, bool)] + [may_reach(held[a[k:k + 20_000]], held[b[k:k + 20_000]], similarity)
                                                      for k in range(0, len(a), 20_000)])
        a, b = a[alive], b[alive]
        bands = np.stack(row.bands)[:, :row.at]
        first = np.concatenate([np.zeros(0, bool)] + [~(bands[a[k:k + 20_000]] == bands[b[k:k + 20_000]]).any(1)
                                                      for k in range(0, len(a), 20_000)])
        return a[first], b[first]

    def survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for row in rows.itertuples():
                out += [(row.band, row.at, row.i, row.j, row.node[n]) for n in np.unique(np.concatenate(pairs_of(row)))]
            yield pd.DataFrame(out, columns=[*keys, "node"])

    def confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for row in rows.itertuples():
                top = {bytes(c): bytes(c) for c in row.component}

                def find(c: bytes) -> bytes:
                    while top[c] != c:
                        c = top[c]
                    return c
                for a, b in zip(*pairs_of(row)):
                    x, y = find(bytes(row.component[a])), find(bytes(row.component[b]))
                    if x != y and linked(row.shingles[a], row.shingles[b], similarity):
                        top[x] = y
                        out.append((row.node[a], row.node[b]))
            yield pd.DataFrame(out, columns=["a", "b"])
    signed = _blocks(members).join(nodes.select("node", "signature", "bands"), "node")
    lists = [F.collect_list(c).alias(c) for c in ("node", "component", "own", "signature", "bands")]
    left = materialize(signed.groupBy(*keys).agg(*lists).filter(F.size("node") > 1).mapInPandas(
        survivors, "band long, at int, i int, j int, node binary"), "survivors")
    whole = left.join(signed, [*keys, "node"]).join(sets, "node")
    return whole.groupBy(*keys).agg(*lists, F.collect_list("shingles").alias("shingles")).mapInPandas(
        confirmed, "a binary, b binary")


def near_duplicates(docs: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that links lead to.  Null and blank
    texts are linked with nothing.  Rows without an id are left out of the
    links too, and are kept; rows that repeat an id come out as often.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def features(batches):
        return _features(batches, width)

    def full_sets(batches):
        for rows in batches:
            found = [shingles(t, width) for t in rows.text]
            yield pd.DataFrame({"node": [node_of(s) for s in found], "shingles": [s.tobytes() for s in found]})
    all_rows = materialize(docs.mapInPandas(features, FEATURES), "features")
    nodes = materialize(all_rows.filter("doc_id IS NOT NULL AND node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "n_shingles", "signature", "bands")).alias("r")).select("node", "r.*"), "nodes")
    banded = nodes.select("node", "doc_id", "n_shingles", F.posexplode("bands").alias("at", "key")).select(
        "node", "doc_id", "n_shingles", "at", F.xxhash64("at", "key").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("held"),
                                        F.min("node").alias("hub")).filter("size > 1")
    members = materialize(banded.drop("n_shingles").join(shared, "band"), "members")

    ids = materialize(members.select("doc_id").distinct(), "member_ids")
    ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    sets = materialize(docs.join(ids, "doc_id", "left_semi").mapInPandas(full_sets, "node binary, shingles binary")
                       .filter("node IS NOT NULL").join(members.select("node").distinct(), "node", "left_semi")
                       .dropDuplicates(["node"]), "shingle_sets")

    links = materialize(_hub_links(members, nodes, sets, similarity), "hub_links")
    placed = members.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = materialize(placed, "placed")
    open_bands = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y")
    rest = _rest_links(placed.join(open_bands.select("band"), "band", "left_semi").select("band", "at", "size", "held", "node", "component"),
                       nodes, sets, similarity)
    found = nodes.select("node", "doc_id").join(components(links.union(rest)), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    found = materialize(found, "found")
    least = materialize(found.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size")), "component_ids")
    named = materialize(tables.join_groups(found, least, ["component"]).select("node", "component_id"), "named")
    component = F.coalesce("component_id", "doc_id")
    return all_rows.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose group has one with a smaller id.

    Of rows that repeat an id, one stays; rows without an id all stay.
    """
    found = near_duplicates(docs)
    counts = found.groupBy("doc_id").agg(F.count("*").alias("_n"), F.max("kept").alias("_kept"))
    changed = materialize(counts.filter("doc_id IS NOT NULL AND (_n > 1 OR NOT _kept)")
                          .select(F.col("doc_id").alias("_id"), "_kept"), "dropped")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    marked = docs.select(F.struct(*columns).alias("_row"), "doc_id").join(changed, F.col("doc_id") == F.col("_id"), "left")
    single = marked.filter("_id IS NULL").select("_row.*")
    repeated = marked.filter("_kept").dropDuplicates(["_id"]).select("_row.*")
    return single.unionByName(repeated)


def linked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(tables.read(spark, base_dir, "documents"), width=4)
