"""Per-link Gamma travel-time learning and scoring on Spark DataFrames.

Sub-packages:

* ``functions`` - Column expressions (Gamma special functions, time slices,
  hashing) and small numpy kernels used inside Arrow-batched tasks.
* ``sources`` - table readers with explicit schemas and the shared row checks
  for observations, links and saved states.
* ``operators`` - reusable DataFrame -> DataFrame operators: step windows and
  look-backs, route masks, as-of matching, state folding, M-step, sampling.
* ``plans`` - the named jobs, each a function ``(spark, base_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming forms of ingestion and learning.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    """Serialise this package's functions by value into Python tasks.

    Executors then need no copy of the package on their path: the numpy
    kernels used inside ``mapInPandas`` travel with the task closure.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
