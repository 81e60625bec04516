"""storeledger: a layered retail warehouse built on Spark DataFrames.

Raw till exports, web-shop API pages and master-data feeds are landed,
cleaned, checked and loaded into a normalized store (NDS), then a star
schema (DDS), from which dashboard marts and load-metadata reports are
computed.  Every operator is a plain function over DataFrames; the jobs in
``storeledger.plans`` wire them to the incoming tables.
"""

__all__ = ["schemas", "session"]
