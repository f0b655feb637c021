"""Book trade jobs covering catalogs, seller offers, editions and key replacements.

Every job takes a Spark session and the directory containing the tables in `tables.SCHEMAS`, and
returns a DataFrame. Jobs that write data also take `work_dir`, which defaults to a new directory
under `spark.checkpoint.dir`. Each module has a companion `<module>_sql` with equivalent DuckDB
queries, which the tests use as a reference.
"""
