"""shopstream: e-commerce clickstream and order analytics on Spark.

Batch reports over raw tracking logs and warehouse tables, joins of clicks
to user tables, JSON/Parquet/SQL access, and Structured Streaming jobs over
click, order and word topics.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions; jobs in ``plans`` and
``streaming`` wire operators to sources and sinks.
"""

__version__ = "0.1.0"
