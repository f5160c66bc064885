"""Built-in queries: each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write use a new warehouse under the shared checkpoint directory, seeded from the data
directory, which is never modified. Scheduled runs call :mod:`afterbell.jobs` with a persistent
warehouse instead. :mod:`afterbell.plans.sql` holds reference SQL for queries expressible in SQL.
"""
