"""sealframe: encrypted, tamper-evident tables and boosted-tree learning on stock Spark.

Data owners seal tables and text files with AES-GCM under their own keys, run
Spark SQL and DataFrame queries over the opened data, release results only to
permitted members, and train, score and explain gradient-boosted tree models,
all as distributed Spark jobs.  Confidentiality and tamper detection hold at
rest; the Spark driver and executors see keys and plaintext.
"""

import sys

from pyspark import cloudpickle

# Functions shipped to Python workers (mapInArrow packers, scorers) are pickled
# by value so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["workspace"]
