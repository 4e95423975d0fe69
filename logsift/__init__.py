"""logsift: log root-cause analytics on Apache Spark.

Reads host and container logs as tables or streams, cleans and tokenises them, classifies
every line by root cause with a weighted rule set, a trained model or both, attaches
severity, contact and recommended actions from a cause catalog, raises alerts, and computes
monitoring reports. It also profiles and prepares labelled data and trains, evaluates and
saves classifiers.

Every operator is a function from DataFrames to a DataFrame, built from Spark SQL
expressions so that Catalyst can prune, push down and code-generate it. Sub-packages:

- ``functions``: column expressions (cleaning, tokens, time parsing, display formats).
- ``sources``: typed table reads, CSV and JSON Lines round trips, landing, the generator.
- ``operators``: classification, enrichment, alerting, containers, vocabulary, profiling,
  reports and machine learning.
- ``plans``: complete jobs that take a Spark session and a data folder.
- ``streaming``: Structured Streaming versions of the monitoring jobs.
"""

__version__ = "0.1.0"
