"""Named queries: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds one Parquet file per table (``order_messages``,
``bronze_orders``, ``products``, ``report_requests``, ``events``). Queries
that stream or write (bronze, silver, gold, snapshot tables, reports) do so
below a fresh folder under the session's checkpoint folder and return what
they wrote, read back.
"""
