"""pricewell: a Spark-native repricing engine for e-commerce catalogues.

It selects the products to reprice from order snapshots, assembles their model
inputs, scores them with a small neural price regressor, bounds each price by its
promotion band and writes new catalogue snapshots. It also trains the regressor
across the cluster and expands daily payment counts into synthetic transactions.

Sub-packages:
    functions  Column -> Column scalar rules (rating parsing, clamping, bounding).
    operators  DataFrame -> DataFrame relational steps (candidates, features, audits).
    sources    Readers and writers (tables, CSV, JSON, JDBC, snapshots, registry).
    plans      End-to-end jobs built from the operators.
    streaming  Structured Streaming versions of the order-driven jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
