"""``DataFrame -> DataFrame`` operators for panel data (entities observed over multiple periods).

Numeric operators expect missing values to be null; use ``columns.nullify_non_finite`` to convert NaN and infinity.
"""
