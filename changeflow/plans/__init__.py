"""Named jobs: each reads the captured tables from a data folder and returns a DataFrame.

Every job is a function ``(spark, base_dir) -> DataFrame`` over the Parquet
tables in ``base_dir`` (topic dumps ``order_topic``, ``shipment_topic``,
``product_topic``; extracts ``order_extract``, ``shipment_extract``; loader
input ``order_submissions``). Where a job's result can be stated in SQL, a
DuckDB query over the same tables sits beside it as a constant ending in
``_SQL``; the tests compare the two.
"""
