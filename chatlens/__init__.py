"""chatlens: Spark-native analytics for exported chat logs.

Every job is a function from DataFrames to a DataFrame, so one plan serves a
single conversation or an archive of many.  Modules:

* ``sources``   -- reading the message tables, CSV exports and stop lists; CSV sinks.
* ``functions`` -- Column expressions: strict time parsing, night shift, period
  labels, quoted-name extraction, mention stripping, tokenisation patterns.
* ``operators`` -- DataFrame operators: message normalisation, activity reports,
  notices, cleaning and splicing of exports, segmentation, keywords, word-cloud
  terms, graphs, approximate summaries and learned models.
* ``plans``     -- end-to-end jobs that read a folder of tables and return results.
* ``streaming`` -- Structured Streaming versions of the ingest and report jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
