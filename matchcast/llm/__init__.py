"""Preparation of text corpora for language-model training, as Spark jobs.

Task functions travel to the executors with each job, so the cluster needs the
third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
