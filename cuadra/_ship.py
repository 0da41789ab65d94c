"""Make Python code that runs on executors travel with the task."""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Pickle the module's functions and classes by value for Spark's Python workers.

    Executors then run pandas functions defined in this package without the
    package being installed or on their path.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[module_name])
