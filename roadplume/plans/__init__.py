"""Named queries over a directory of Parquet tables, each a function of (spark, data_dir).

A query module's companion `*_sql` module holds reference implementations in plain DuckDB SQL, using brute force
and independent formulas where possible. The tests compare the results of the two.
"""
