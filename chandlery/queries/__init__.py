"""Ready-made queries. Each takes a session and the folder that holds the input tables.

Queries that run a job give it a new scratch folder. The `*_sql` modules state the same results
in DuckDB's SQL, by other methods, and the tests hold the queries to them.
"""
