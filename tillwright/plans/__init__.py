"""The cleaning pipelines, reports and jobs, built from operators, functions and sources.

Every function named after a query takes ``(spark, tables_dir)``: the folder holding the
raw tables (``csv_sale_rows``, ``sale_messages``, ``store_rows``, and the shared
``lineitem``, ``events``, ``supplier``, ``nation``) as ``<name>.parquet``.
"""
