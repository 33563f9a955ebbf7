"""shelfwise: purchase-log analytics on Spark.

Answers two questions about a store chain's purchase log, in batch and as
streams: which products are popular right now (per-interval counts against
a percentile threshold), and which products the same shoppers buy together
(frequent itemsets, the item index behind "also bought", and cart
suggestions).  Everything is expressed with DataFrames and Spark SQL so the
optimizer plans the joins, shuffles and scans.
"""

__version__ = "0.1.0"
