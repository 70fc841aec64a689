"""Named jobs and reports over a data folder of census tables.

Every function here takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame. SQL constants beside them state
the same results in plain SQL over the raw tables, as a test of the jobs.
"""
