"""Jobs: each reads its tables by path, applies operators, commits any changes and returns a result.

A job takes the session and a `data_dir` (see `Store`). Jobs that write also take an `out_dir`; if
it is omitted, they do a trial run in the cluster's shared directory. Monetary values are returned
as doubles but stored as exact decimals.

The `.sql` file named after a job is its DuckDB reference query; the tests compare the two results.
"""
