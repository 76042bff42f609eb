"""Training-data operators: filtering, de-duplication, scoring, packing and search of text corpora.

Functions of this package that run in executor Python workers are shipped by
value, so workers need numpy and pyarrow but not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
