"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

:data:`shelfsight.sources.tables.SCHEMAS` lists the tables. Queries that run a full job write to a
new directory under ``spark.checkpoint.dir``; call the job directly to choose the output path.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as a test reference.
"""
