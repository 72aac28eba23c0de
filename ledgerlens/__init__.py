"""ledgerlens: purchase-order anomaly detection and audit reporting on Apache Spark.

The package turns an order export into features, fits an isolation forest across the
cluster, scores and explains orders in batch or as a stream, assigns risk levels, and
produces the evaluation, audit and reviewer-feedback reports that go with them.  Every
operator is a function from DataFrames to a DataFrame; whole jobs live in
:mod:`ledgerlens.plans`.
"""

__all__ = ["schemas"]
