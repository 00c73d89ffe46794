"""Shipping this package's Python code to executors.

A few operators run Python on executors (grouped-map and stateful pandas
functions). Registering the package for pickling by value sends those
functions with the task itself, so executors do not need the package
installed. Installing it on the cluster works as well.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_package_by_value() -> None:
    """Pickle functions of this package by value (idempotent)."""
    package = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(package)
    except ValueError:
        pass
