"""shoplens: e-commerce clickstream and ad-click analytics on Spark.

Batch reports over the action log (top categories, their top sessions, each
area's top products with a city breakdown) and a streaming ad-click job
(blacklist of abusive clickers, running totals, each area's daily top ads),
all expressed as DataFrame plans that Spark's optimizer and adaptive
execution distribute.
"""

__version__ = "0.1.0"
