"""Ready-to-run jobs.

Each ``run_*`` function takes ``(spark, tables_dir)``: it reads the stored
tables of a deployment from ``tables_dir`` and applies one operator (or a
chain of them) with the standard parameters of the dashboards and nightly
jobs. Keyword arguments override the reporting moment and parameters.
"""
