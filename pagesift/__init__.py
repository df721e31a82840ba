"""Cleaning and deduplication of crawled web text on Spark."""

import sys

from pyspark import cloudpickle

from pagesift.settings import (
    Cleaning,
    MinHashTables,
    SearchLimits,
    Similarity,
    TrialCaps,
)

__all__ = ["Cleaning", "MinHashTables", "SearchLimits", "Similarity", "TrialCaps"]

# Pickle task helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
