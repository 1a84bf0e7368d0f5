"""Models over the ledger: scam classification, gas price forecasts, address segments, anomaly scores.

Features are computed with DataFrame aggregations (partial on the map side);
the classifier and the segments are fitted with Spark MLlib estimators, the
forecast and the anomaly scores with aggregates and window functions, so
training data never leaves the executors.
"""
