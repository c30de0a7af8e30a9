"""Subscriber analytics on Spark.

Loads raw subscriber extracts and workbooks into a versioned subscribers
table, builds churn, value and segmentation features, trains and scores
MLlib models, evaluates logged scores and summarises billing behaviour.
Every job is a DataFrame plan, so the work grows with the cluster.
"""

__all__ = ["session"]
