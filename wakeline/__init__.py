"""Cleaning and analysing vessel position reports with PySpark."""

import sys

from pyspark import cloudpickle
from wakeline.session import build_session
from wakeline.settings import CleaningSettings, Roles

__all__ = [
    "CleaningSettings",
    "Roles",
    "build_session",
]

# Pickle the package's few Python UDFs by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
