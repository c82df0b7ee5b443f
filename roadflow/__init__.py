"""roadflow: road-link traffic telemetry on Spark.

Collects per-link speed and travel-time readings from landed XML API
responses, moves them as JSON messages into a keyed readings table (batch or
Structured Streaming), keeps a camera catalog, and answers the serving and
reporting queries over those tables as DataFrame plans.

Layout:
    schemas      declared table schemas and keys
    sources      table readers and writers (Parquet, file streams, JDBC, HTTP)
    functions    column-level building blocks (XML, numbers, JSON, formats)
    operators    DataFrame -> DataFrame operators
    plans        end-to-end jobs over a folder of tables
    streaming    Structured Streaming jobs
"""

__version__ = "0.1.0"
