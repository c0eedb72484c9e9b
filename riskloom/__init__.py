"""Transaction-risk analytics on Spark.

Detect suspicious mobile-money payments in tables and streams, grade and store
the resulting alerts, train and evaluate classifiers on imbalanced data, explain
scores feature by feature, and answer monitoring and search questions over the
alert history.  Every job is a DataFrame, MLlib or Structured Streaming plan.
"""

__version__ = "0.1.0"
