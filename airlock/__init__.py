"""airlock: constraint-enforced loading of related tables on Spark.

Declare tables with their types, defaults, keys and rules (``airlock.spec``);
airlock conforms incoming DataFrames to them, draws ordered surrogate keys,
skips rows whose conflict key is taken, reports every broken rule as a
DataFrame and appends only valid batches, parents first.
"""

__version__ = "0.1.0"
