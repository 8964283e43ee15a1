"""Score observed route times against the route-time distribution.

The distribution of a weighted route time (``functions.mixture``) has no
closed form, so it is evaluated in numpy inside ``mapInPandas``.  Rows are
dealt round-robin over the cores first (``spread``), never grouped by mask, so
a mask shared by a third of all rows is spread over all tasks; inside an Arrow
batch the rows with equally many links are evaluated together.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..functions import mixture


def same_size(lists: Iterable) -> list[np.ndarray]:
    """Positions of the lists of each length, lists that are null or empty left out."""
    sizes = np.array([0 if v is None else len(v) for v in lists])
    return [np.flatnonzero(sizes == size) for size in np.unique(sizes) if size]


def as_lists(values: Iterable) -> np.ndarray:
    """Rows, such as those of a matrix, as a column of lists."""
    return pd.Series([*values], dtype=object).to_numpy()


def _evaluate(pdf: pd.DataFrame, value_col: str, want_pdf: bool, want_cdf: bool) -> pd.DataFrame:
    scores = {name: np.full(len(pdf), np.nan) for name, want in (("log_pdf", want_pdf), ("percentile", want_cdf)) if want}
    whole = pdf[["ks", "thetas", "weights"]].notna().all(axis=1).to_numpy()
    ys = pdf[value_col].to_numpy(dtype=float)
    for at in same_size(pdf["ks"].where(whole, None)):
        ks, thetas, weights = (np.stack(pdf[c].to_numpy()[at]).astype(float) for c in ("ks", "thetas", "weights"))
        scales = weights * thetas
        ok = ((ks > 0) & (scales > 0) & np.isfinite(ks) & np.isfinite(scales)).all(1)
        for name, law in (("log_pdf", mixture.log_pdf), ("percentile", mixture.cdf)):
            if name in scores:
                scores[name][at[ok]] = law(ks[ok], scales[ok], ys[at[ok]])
    return pdf.assign(**scores)


def score_route_times(df: DataFrame, value_col: str = "total", log_pdf: bool = True,
                      percentile: bool = True) -> DataFrame:
    """Add ``log_pdf`` (log density) and/or ``percentile`` (P(Y <= value)).

    ``df`` needs ``weights``, ``ks``, ``thetas`` (aligned arrays) and the
    value column; rows with null arrays get null scores.
    """
    fields = list(df.schema.fields)
    if log_pdf:
        fields.append(T.StructField("log_pdf", T.DoubleType()))
    if percentile:
        fields.append(T.StructField("percentile", T.DoubleType()))
    schema = T.StructType(fields)

    def run(batches):
        for pdf in batches:
            yield _evaluate(pdf, value_col, log_pdf, percentile)

    return spread(df).mapInPandas(run, schema)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows before heavy per-row Python work, so a small or
    coalesced input still uses every core and a hot key cannot pile up in one
    task.  The session's number of shuffle partitions, which is set for the size
    of the data, gives the number of tasks; twice the cores is the least."""
    spark = df.sparkSession
    return df.repartition(max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
