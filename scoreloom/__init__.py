"""Train, score, evaluate and explain tabular models as Spark jobs."""

import sys

from pyspark import cloudpickle

from scoreloom.models.model import Feature, Input, Model, Node, Output, Weight
from scoreloom.models.store import load_model, save_model
from scoreloom.operators.scoring import score

__all__ = [
    "Feature",
    "Input",
    "Model",
    "Node",
    "Output",
    "Weight",
    "load_model",
    "save_model",
    "score",
]

# Pickle the Python helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
