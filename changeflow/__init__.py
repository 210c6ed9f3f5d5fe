"""changeflow: change-data-capture processing on Apache Spark.

Reads database change events (JSON envelopes on per-table topics), decodes them
into typed change tables, rebuilds table state from them, joins orders with their
products and shipments in batch and as streams, and writes keyed tables, search
documents, topics and files. Every job is a DataFrame / SQL / Structured
Streaming plan; Python runs on executors only where a job needs per-key state.
"""

__version__ = "0.1.0"
