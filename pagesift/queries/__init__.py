"""Predefined jobs and reports over a directory of Parquet tables, each a function of `(spark, data_dir)`.

Queries run on full tables with the default settings. Those that write output use a new working directory under
`spark.checkpoint.dir`; call `pagesift.plans` directly to customize paths and settings. The `*_sql` modules
provide equivalent DuckDB SQL for independently validating the results.
"""
