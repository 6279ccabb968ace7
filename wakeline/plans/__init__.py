"""End-to-end jobs composed from the operators.

:mod:`wakeline.plans.run` is the cleaning pipeline for arbitrary input. Most other modules define
jobs with the signature ``job(spark, data_dir) -> DataFrame`` over the tables in a data directory.
Each has a matching ``*_sql`` module with equivalent DuckDB SQL that the tests use as a reference.
"""
