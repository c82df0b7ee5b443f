"""End-to-end jobs over a folder of tables.

Each job takes the Spark session and the folder that holds the tables
(``<folder>/<table>.parquet``), plus keyword parameters with the defaults of
``roadflow.plans.defaults``, and returns a DataFrame.
"""
