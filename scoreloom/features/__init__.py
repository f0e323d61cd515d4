"""Feature engineering steps that are fitted on training data and can then be applied to any dataset."""

from scoreloom.features.binning import EncodedBins, MonotonicBins, QuantileBins
from scoreloom.features.calendar import DatePart
from scoreloom.features.encoders import (
    Frequency,
    GroupStatistics,
    LabelIndex,
    OneHot,
    TargetEncoding,
    WeightOfEvidence,
)
from scoreloom.features.folds import with_folds
from scoreloom.features.interactions import Interaction
from scoreloom.features.lags import History
from scoreloom.features.numeric import Clusters, SingularVectors, Standardisation
from scoreloom.features.steps import Step, apply_steps, load_steps, save_steps
from scoreloom.features.text import TextScore

__all__ = [
    "Clusters",
    "DatePart",
    "EncodedBins",
    "Frequency",
    "GroupStatistics",
    "History",
    "Interaction",
    "LabelIndex",
    "MonotonicBins",
    "OneHot",
    "QuantileBins",
    "SingularVectors",
    "Standardisation",
    "Step",
    "TargetEncoding",
    "TextScore",
    "WeightOfEvidence",
    "apply_steps",
    "load_steps",
    "save_steps",
    "with_folds",
]
