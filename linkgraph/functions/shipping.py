"""Shipping Python task code to executors.

Pandas UDFs and ``mapInPandas`` functions of this package run in executor
Python workers.  Registering their modules for pickling by value sends the code
with each task, so the package needs to be installed on the driver only.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
