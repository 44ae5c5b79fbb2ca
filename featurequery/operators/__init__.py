"""Spatial operators over DataFrames.

Operators expect shapes in a ``geometry`` column (see :mod:`featurequery.functions.geometry`) and points in the
columns ``x`` and ``y``. Column names that start with an underscore are reserved for internal use.
"""
