"""Scalar functions that build Spark SQL expression strings.

Each function takes and returns SQL strings for ``selectExpr``, ``F.expr`` or ``spark.sql``. Feature
tables have hundreds of columns, and a SQL string needs only one JVM call per column, whereas a
``Column`` expression tree needs several calls per operator.
"""
