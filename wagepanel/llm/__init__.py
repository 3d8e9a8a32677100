"""Operators that turn raw text, web pages and embeddings into language-model training data.

The rest of the library does not depend on this package. ``queries`` applies each operator to its
table with production settings.
"""

from pyspark import cloudpickle

import wagepanel

# Serialise task code by value so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(wagepanel)
