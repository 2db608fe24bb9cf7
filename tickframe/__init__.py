"""tickframe: market time-series analytics as composable Spark DataFrame jobs.

Operators take and return DataFrames.  Where row order matters they take the
key columns, the time column and an arrival-order tie-break explicitly, so the
same operator works for one instrument or millions of them.

Sub-packages:

* ``sources``   - typed readers and writers for bar files, candles, messages,
                  text logs and the broker callback tables.
* ``functions`` - column expressions (time features, identifiers, formats).
* ``operators`` - bars, returns, panels, ordering, signals, sequences,
                  keyed-table maintenance, broker event folds, forecasting.
* ``plans``     - complete jobs of the form ``job(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the live jobs.
"""

__version__ = "0.1.0"
