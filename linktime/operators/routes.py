"""Route preparation: turn a matched route into a link mask.

A route is an ordered list of link ids plus spots (points with an offset in
metres from the start of their link); the first spot lies on the first link
and the last spot on the last link.  The first and last links are usually
only partly travelled.

``resolve_links`` looks every link of a route up in the link dimension once,
through an equi-join of the exploded links, and regroups per route (a route is
a short array, so groups stay small).  The mask rules are then pure array
expressions over the aligned node and length arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled-mask rule: a lone link counts only if more than 60 % of it was
# travelled; partial links are weighted by fraction ** 1.5 and dropped below 0.1.
SINGLE_LINK_MIN_FRACTION = 0.60
FRACTION_EXPONENT = 1.5
MIN_LINK_WEIGHT = 0.1

# Clip rule thresholds: near the start is within max(20 m, 30 %) of the link,
# near the end is beyond min(70 %, length - 20 m).
CLIP_NEAR_M = 20.0
CLIP_LOW = 0.3
CLIP_HIGH = 0.7


def resolve_links(df: DataFrame, key, links_col: str, links_dim: DataFrame) -> DataFrame:
    """Add ``link_nodes`` and ``link_lengths`` aligned with ``links_col``
    (null entries for unknown links) and ``all_known``.

    ``links_dim``: link_id, node, length.  ``key`` must identify rows.
    """
    key = list(key)
    ex = df.select(*key, F.posexplode(links_col).alias("_pos", "link_id"))
    j = ex.join(links_dim.select("link_id", "node", "length"), "link_id", "left")
    g = j.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "node", "length"))).alias("_r"),
        F.count("node").alias("_known"))
    res = g.select(*key,
                   F.transform("_r", lambda s: s["node"]).alias("link_nodes"),
                   F.transform("_r", lambda s: s["length"]).alias("link_lengths"),
                   "_known")
    out = df.join(res, key, "left")
    n = F.coalesce(F.size(links_col), F.lit(0))
    return (out.withColumn("all_known", F.coalesce(F.col("_known"), F.lit(0)) == n)
            .withColumn("link_nodes", F.coalesce("link_nodes", F.array().cast("array<bigint>")))
            .withColumn("link_lengths", F.coalesce("link_lengths", F.array().cast("array<double>")))
            .drop("_known"))


def first_offset(spots: Column) -> Column:
    return F.try_element_at(spots, F.lit(1))["offset"]


def last_offset(spots: Column) -> Column:
    return F.try_element_at(spots, F.lit(-1))["offset"]


def _fractions(lengths: Column, o1: Column, o2: Column) -> Column:
    """Travelled fraction per position of a multi-link route."""
    n = F.size(lengths)
    return F.transform(lengths, lambda L, i: F.when(i == 0, F.try_divide(L - o1, L))
                       .when(i == n - 1, F.try_divide(o2, L))
                       .otherwise(F.lit(1.0)))


def _kept(y: Column) -> Column:
    w = F.pow(y, F.lit(FRACTION_EXPONENT))
    return y.isNotNull() & ~F.isnan(y) & (y >= 0) & (y <= 1) & (w >= F.lit(MIN_LINK_WEIGHT))


def scaled_mask(links: Column, nodes: Column, lengths: Column, o1: Column, o2: Column) -> Column:
    """struct(nodes, weights, short_single) of the scaled mask.

    One distinct link: fraction (o2 - o1) / L, kept only above 0.60.  Else
    (L - o1) / L for the first link, 1.0 in the middle, o2 / L for the last.
    weight = fraction ** 1.5; positions with weight < 0.1 or a fraction
    outside [0, 1] are dropped (each position of a repeated link on its own).
    Assumes every link is known with a positive length.
    """
    single = F.size(F.array_distinct(links)) == 1
    y_single = F.try_divide(o2 - o1, F.try_element_at(lengths, F.lit(1)))
    ys = F.when(single, F.array(y_single)).otherwise(_fractions(lengths, o1, o2))
    ns = F.when(single, F.array(F.try_element_at(nodes, F.lit(1)))).otherwise(nodes)
    z = F.filter(F.arrays_zip(ns.alias("n"), ys.alias("y")), lambda e: _kept(e["y"]))
    short = single & ~(F.coalesce(y_single, F.lit(0.0)) > F.lit(SINGLE_LINK_MIN_FRACTION))
    return F.struct(F.transform(z, lambda e: e["n"]).alias("nodes"),
                    F.transform(z, lambda e: F.pow(e["y"], F.lit(FRACTION_EXPONENT))).alias("weights"),
                    short.alias("short_single"))


def scaled_mask_status(has_one_route: Column, known_positive: Column, o1: Column, o2: Column,
                       mask: Column) -> Column:
    """First failing reason of the scaled-mask rule, or 'ok'."""
    return (F.when(~has_one_route, F.lit("no_single_route"))
            .when(~known_positive, F.lit("unknown_link"))
            .when(o1.isNull() | o2.isNull(), F.lit("no_offset"))
            .when(mask["short_single"], F.lit("short_single"))
            .when(F.size(mask["nodes"]) == 0, F.lit("empty_mask"))
            .otherwise(F.lit("ok")))


def positive_lengths(lengths: Column) -> Column:
    return F.forall(lengths, lambda L: L.isNotNull() & (L > 0))


def clip_mask(nodes: Column, lengths: Column, o1: Column, o2: Column) -> Column:
    """Unweighted mask after clipping partly travelled end links, or null
    when the clip is ambiguous (rejected).

    Start: o1 <= max(20, 0.3 L) keeps the first link; o1 >= min(0.7 L, L - 20)
    drops it (rejected if it is the only link); otherwise rejected.  Then the
    same, mirrored, for the last link of what is left, with o2.  Finally a
    single remaining distinct link with o1 >= o2 is rejected.
    """
    n = F.size(nodes)
    L1 = F.try_element_at(lengths, F.lit(1))
    keep1 = o1 <= F.greatest(F.lit(CLIP_NEAR_M), F.lit(CLIP_LOW) * L1)
    drop1 = o1 >= F.least(F.lit(CLIP_HIGH) * L1, L1 - F.lit(CLIP_NEAR_M))
    after1_nodes = F.when(keep1, nodes).when(drop1 & (n > 1), F.slice(nodes, 2, n - 1))
    after1_len = F.when(keep1, lengths).when(drop1 & (n > 1), F.slice(lengths, 2, n - 1))
    m = F.size(after1_nodes)
    L2 = F.try_element_at(after1_len, F.lit(-1))
    keep2 = o2 >= F.least(F.lit(CLIP_HIGH) * L2, L2 - F.lit(CLIP_NEAR_M))
    drop2 = o2 <= F.greatest(F.lit(CLIP_NEAR_M), F.lit(CLIP_LOW) * L2)
    have = after1_nodes.isNotNull()
    after2 = F.when(have & keep2, after1_nodes).when(have & drop2 & (m > 1), F.slice(after1_nodes, 1, m - 1))
    bad_single = (F.size(F.array_distinct(after2)) == 1) & (o1 >= o2)
    return F.when(after2.isNotNull() & ~bad_single, after2)
