"""Preconfigured pipelines that run the jobs and operators on a folder of plant tables.

A plan is a function that takes a Spark session and that folder. It applies the settings in
:mod:`tagflow.plans.plant`, writes to a new folder under ``spark.checkpoint.dir`` and returns a
DataFrame. Plans that output files read them back and return their contents. Plans that read an
archive, workbook files or a database take that location instead of the table folder.

A ``<PLAN>_SQL`` constant next to a plan is its reference query: plain DuckDB SQL that produces the
same result but is not designed to scale. The tests compare each plan against it.
"""
