"""End-to-end jobs: each reads the stored tables from a folder and runs one report.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that write tables put them
below the session's output folder (see ``riskframe.session``).
"""
