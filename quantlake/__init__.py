"""quantlake: market-data and news-sentiment analytics as Spark DataFrame jobs.

Every operator takes and returns DataFrames and works on all symbols,
portfolios or articles at once.  Sub-packages:

* ``sources``   - typed readers for raw feeds, stored tables and files, and sinks.
* ``functions`` - column expressions shared by the operators (parsing, text).
* ``operators`` - the building blocks: cleaning, indicators, preparation,
  sentiment, backtests, portfolios and models.
* ``plans``     - composed jobs over a folder of input tables.
* ``streaming`` - Structured Streaming versions of the ingest and state jobs.
"""

__version__ = "0.1.0"
