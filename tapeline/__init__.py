"""tapeline: market-data pipelines on Spark.

Decodes streams of one-minute price bars and intraday trades, archives them,
thins trades to one per session minute, computes per-ticker metrics (traded
volume, price extremes, first and last open, price range and growth) and
publishes results to files, message topics or a search index.

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column``
helper built from Spark's own expressions, so the same code serves batch
jobs and Structured Streaming queries and runs unchanged from a laptop to a
cluster.
"""

__version__ = "0.1.0"
