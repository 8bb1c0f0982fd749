"""tidepool: Spark DataFrame jobs for the data work around machine-learning models.

Feature tables from event and history tables, exact evaluation of logged
scores, label and detection audits, model fitting with MLlib, and request-log
monitoring with Structured Streaming.  Every job is a function from
DataFrames (or a table folder) to a DataFrame.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
