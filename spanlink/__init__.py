"""spanlink: batch entity linking over large text collections on Apache Spark.

The library reads raw crawl lines (JSON) and passage lines (tab separated),
detects entity mentions with exact code-point offsets, links them to a
knowledge base by prior, context and coherence, and exports nested
per-document annotations.  Every stage is a function from DataFrames to
DataFrames; the ``plans`` package wires stages into jobs over table folders.
"""

import sys

from pyspark import cloudpickle

# Functions and classes of this package travel to Python workers by value,
# so executors run the pandas UDFs and taggers without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schemas", "session"]
