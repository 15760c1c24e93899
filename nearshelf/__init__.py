"""Item-to-item collaborative filtering on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from nearshelf.model import Model, SavedModel, fit, load_model
from nearshelf.operators.filters import as_interactions
from nearshelf.operators.similarity import item_similarities
from nearshelf.params import ModelParams

__all__ = [
    "Model",
    "ModelParams",
    "SavedModel",
    "as_interactions",
    "fit",
    "load_model",
]

# Pickle executor-side functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
