"""Reports built from the loaded tables.

Most provide a DataFrame transformation and a `(spark, data_dir)` wrapper that applies it to the
tables in a directory. The `sql` directory contains the equivalent plain SQL queries.
"""
