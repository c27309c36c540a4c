"""Predefined queries over a directory of health questionnaire tables.

Each query is a function of ``(spark, sf_dir)``, where ``sf_dir`` holds the tables described in
``riskloom.sources.tables``. Queries write any output to a new directory under the session's
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL for the tests.
"""
