"""Daily market prices on Spark: land provider payloads, curate bars, audit and analyse them.

functions   column expressions
operators   DataFrame transformations
models      models fitted to the data
sources     folder, SQL and catalog tables, and price providers
jobs        batch jobs that modify stored tables
streaming   streaming jobs that process files as they arrive
plans       named queries over a folder of input tables
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python functions that run on executors are serialized with the task.
# Executors need numpy, pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
