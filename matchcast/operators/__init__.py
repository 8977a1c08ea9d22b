"""DataFrame-to-DataFrame building blocks of the jobs.

The few functions that run in Python workers travel with their job, so the cluster needs pandas
and numpy but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
