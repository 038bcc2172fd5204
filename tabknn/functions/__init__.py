"""Builders for scalar Spark SQL expression strings, for use in ``selectExpr``, ``where`` and ``F.expr``.

Arguments and results are SQL expressions, so the functions compose. A distance over fourteen features has hundreds of
terms; a SQL string reaches the JVM in one Py4J call, whereas the equivalent ``Column`` needs one call per term.
"""
