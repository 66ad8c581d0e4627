"""Operators that turn a document corpus into training data for language models.

Each module holds one operator; ``queries`` applies them to the tables of a
corpus folder (``documents``, ``embeddings``, ``pages``, ``benchmark`` and
``conversations``). Every operator takes its input as a DataFrame, names the
columns it reads as arguments and returns only columns of its own, so other
columns of the input never clash with its result.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
