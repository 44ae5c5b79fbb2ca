"""Row-level expressions: JSON values, property type coercion, geometry formats, measures and predicates.

The builders take and return SQL expression strings, so the same definition works in ``selectExpr``,
``where`` and the SQL functions exposed by :mod:`featurequery.sql`.
"""
