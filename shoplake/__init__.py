"""shoplake: a Spark-native analytics warehouse for an online shop.

The package turns six raw store tables (users, products, orders, order lines,
click events and A/B exposures) into clean normalized tables, a star schema and
a set of business views (headline KPIs, monthly GMV, channel and experiment
read-outs, category and SKU Pareto tables, cohorts and basket pairs).

Every operator is a function from DataFrames to DataFrames; only the jobs in
``shoplake.plans`` and ``shoplake.streaming`` run actions and write files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
