"""Food-delivery analytics on Spark.

Loads the customer, restaurant, rider, order and delivery tables, audits
them, ingests the raw order feed and answers business questions about
customers, restaurants, riders and demand. Every report is a function from
DataFrames and keyword parameters to a DataFrame, built from Spark's own
operators so that the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
