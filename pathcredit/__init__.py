"""Multi-touch marketing attribution on Spark.

Builds the journey of sessions leading to each conversion, attributes the conversion to those
sessions, stores the credit and reports cost and revenue per channel.
"""

import sys

from pyspark import cloudpickle

from pathcredit.operators.journeys import Journeys, Selection
from pathcredit.plans.run import AttributionRun, run_attribution
from pathcredit.plans.scorers import ServiceScorer
from pathcredit.scoring.batching import BatchLimits
from pathcredit.scoring.client import CallPolicy
from pathcredit.scoring.service import ScoringService
from pathcredit.sources.inputs import Inputs
from pathcredit.sources.store import Store

__version__ = "0.2.0"
__all__ = [
    "AttributionRun",
    "BatchLimits",
    "CallPolicy",
    "Inputs",
    "Journeys",
    "ScoringService",
    "Selection",
    "ServiceScorer",
    "Store",
    "run_attribution",
]

# Pickle the helpers that run in Python workers by value, so they are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
