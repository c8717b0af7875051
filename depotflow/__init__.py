"""depotflow: warehouse and logistics data products on Spark.

The package builds reporting tables for a distribution warehouse from the
replicated operational tables of its warehouse system: an item master, stock
positions, outbound order status, value-added-service billing, daily activity
counters, data-quality audits and incremental fact loads.  Every product is a
function from DataFrames to a DataFrame, planned and run by Spark.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
