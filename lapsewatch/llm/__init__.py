"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
