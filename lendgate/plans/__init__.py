"""Jobs and reports.

Most are functions that take ``(spark, data, ...)`` and return a DataFrame, where ``data`` is a
directory of Parquet tables or a ``Tables`` object. Jobs that write outputs accept an ``out_dir``,
which defaults to a new folder in the shared working directory. Each module has a ``<module>_sql``
counterpart with a DuckDB SQL reference implementation for the default policies; the tests compare the two.
"""
