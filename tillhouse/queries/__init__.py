"""Jobs and reports exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` follows the layout expected by ``tillhouse.sources.datasets`` and is never modified: jobs
that write use a temporary warehouse in scratch space. Where a result can be expressed in SQL, a
``*_SQL`` constant next to the function holds the equivalent DuckDB query, and the tests compare the two.
"""
