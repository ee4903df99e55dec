"""Row-level SQL expression builders.

Each function takes and returns Spark SQL expression strings, so the results are composable, work
in ``where``, ``selectExpr`` and ``spark.sql``, and are evaluated in the JVM.
"""
