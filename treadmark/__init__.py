"""treadmark: tire-retail market, price-index and scorecard analytics on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``),
scalar column helpers (``functions``), table readers and writers
(``sources``), end-to-end batch jobs (``plans``) and Structured Streaming
jobs (``streaming``). Every job is a declarative Spark plan: Catalyst prunes
columns, pushes filters into the Parquet scans and chooses join strategies;
nothing is collected to the driver.
"""

from treadmark.defaults import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
