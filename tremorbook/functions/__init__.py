"""Row-level expressions composed from Spark's built-in functions.

Each helper takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where``
and ``F.expr``. The decoders nest hundreds of these calls. A string is sent to the JVM in one call,
whereas ``Column`` objects would each cost a Py4J round trip on every micro-batch.
"""
