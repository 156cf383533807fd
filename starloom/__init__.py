"""starloom: star-schema ETL and analysis on Spark DataFrames.

The library turns raw song catalogues, listening logs, CSV event exports,
bike-trip archives and daily weather into checked star schemas on Parquet and
answers questions over them.  Everything is expressed with the public
DataFrame, SQL and Structured Streaming APIs so Catalyst can push filters
down, prune columns and pick join strategies at any scale.

Subpackages:

* ``functions`` - column expressions (time parsing, lenient casts, calendar parts).
* ``operators`` - relational helpers, load modes and data-quality checks.
* ``sources`` - file scans and sinks (JSON, CSV, zipped CSV, Parquet).
* ``plans`` - table builders, jobs and analyses for the two domains.
* ``streaming`` - incremental file loads with Structured Streaming.
"""

__version__ = "0.1.0"
