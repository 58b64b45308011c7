"""Tables of the ``shop`` film rental database, and Spark jobs for its views and routines.

A dump contains only base tables. These jobs reproduce the database's views, stored routines and
triggers from live or restored tables, using set-based operations instead of one call per row.
"""
