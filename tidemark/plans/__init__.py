"""Named jobs and reports: each builds one result from the input tables.

Every function here takes the Spark session and the folder that holds the
input tables (``landing_files``, ``order_lines``, ``order_snapshot``,
``taxi_trips`` as Parquet) and returns a DataFrame.
"""
