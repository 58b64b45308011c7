"""Jobs that operate on a database server's catalog.

A catalog is a DataFrame with one row per table or view: ``table_schema``, ``table_name``,
``table_type``, ``engine``, ``table_collation``, ``table_rows``, ``data_length``, ``index_length``,
``create_sql`` and ``column_list``, an array of ``column_name``, ``data_type``, ``column_key`` and
``is_nullable``. All name comparisons are case- and whitespace-sensitive.
"""
