"""Next-product recommendation on Spark.

The package cleans subscription extracts, turns them into one ordered product
history per customer, ranks the products that follow every history prefix by
their lift against all other prefixes of the same length, and serves those
rankings back to customers. Every step is a DataFrame-to-DataFrame function so
that Catalyst plans the whole job; ``nextproduct.plans`` wires the steps into
runnable jobs over a folder of Parquet tables.
"""

from nextproduct.config import DEFAULT_CONFIG, RecommenderConfig

__all__ = ["DEFAULT_CONFIG", "RecommenderConfig"]
