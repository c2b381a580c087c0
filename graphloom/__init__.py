"""graphloom: DataFrame operators for analysing large directed follower graphs on Spark.

Every operator is a plain function from DataFrames to DataFrames, so it composes
with ``DataFrame.transform`` and leaves physical planning to Catalyst.  Edge
lists use the columns ``src`` (the follower) and ``dst`` (the account followed).
"""

__version__ = "0.1.0"
