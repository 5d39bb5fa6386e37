"""offerscope: Spark analytics for GPU rental marketplace offers.

The library turns landed marketplace responses and daily CSV snapshots of
on-demand (ask) and spot (bid) offers into a partitioned history, and answers
price, spread, supply, bundle and listing-churn questions over it with lazy
``DataFrame -> DataFrame`` functions built from Spark's own operators.
"""

__version__ = "0.1.0"
