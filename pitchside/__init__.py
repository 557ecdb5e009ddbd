"""pitchside: football form features, outcome models and odds arbitrage as Spark DataFrame jobs.

Subpackages:

- ``sources``: readers for the stored tables, landed result files, captured feed payloads and fixture pages.
- ``functions``: column expressions (price parsing, match keys, day-first dates, seasons, form codes).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (cleaning, form windows, arbitrage pricing, models).
- ``plans``: whole jobs of ``(spark, base_path)`` that read the tables under ``base_path`` and return a result.
- ``streaming``: Structured Streaming versions of the ingest, snapshot and arbitrage jobs.
"""

__version__ = "0.1.0"
