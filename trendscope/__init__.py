"""trendscope: track which tools rise and cool among trending software repositories.

The library turns captured listing pages and API responses into daily snapshot
tables, enriches snapshots with validated labels from a caller-supplied language
model (in batch or as a stream), stores the labelled rows idempotently by day,
and computes momentum scores, roll-ups, rankings and daily series over them.

Every operator is a ``DataFrame -> DataFrame`` function; only sinks and
pipelines trigger Spark actions.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers (the listing parser and the model
# caller) travel with each task by value, so executors need no installed copy
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
