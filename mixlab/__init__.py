"""mixlab: concrete-mix laboratory data work on Apache Spark.

Harmonise landed lab sheets and extracted report tables, merge and clean them,
derive features, audit rows against plausibility rules, profile the data, train
and select strength regressors, and score tables, request batches and streams.
Every operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
