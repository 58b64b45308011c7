"""Spark SQL expression builders.

Every builder takes and returns SQL strings for use in ``selectExpr``, ``where`` or ``F.expr``.
The expressions are generated from a table's schema and can be large. As strings they are sent to
the JVM in a single call and evaluated there, without running Python on the executors.
"""
