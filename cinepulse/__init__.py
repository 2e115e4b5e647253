"""cinepulse: viewing-event and service-telemetry analytics on Spark.

The package turns raw viewer events into settled facts, daily product metrics,
cohort retention and published daily documents, and turns request logs and
scraped metric samples into rates, latency quantiles, alerts and SLI verdicts.

Layout:

* ``sources``   -- readers for the stored tables, posted JSON and topic records.
* ``functions`` -- column-level helpers (time formatting, rounding, series keys).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- whole jobs that read tables from a folder and return results.
* ``streaming`` -- Structured Streaming versions of the ingest and refresh jobs.
"""

__all__ = ["config", "session", "schemas"]
