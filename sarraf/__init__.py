"""Spark-native analytics for Iranian market data.

Landed exchange responses and raw market tables become typed DataFrames;
option boards are priced with Black-Scholes-Merton, Greeks and implied
volatility; bonds give the risk-free rate; commodity, equity, index and
register feeds are cleaned and joined.  Every operator is a lazy
DataFrame -> DataFrame transformation over all instruments at once.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers need no installed copy.

    Pandas UDFs and ``mapInArrow`` functions defined here then run on any
    executor; on a cluster the package may also be shipped with ``--py-files``.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
