"""Shipping Python task code to executors.

Pandas UDFs and ``mapInPandas`` functions are pickled on the driver and run
on executors.  Functions of an importable module are pickled by reference,
which fails on executors where this package is not installed.  Modules that
define task code register themselves here so their functions travel by
value; on a cluster the package can instead be installed on every node or
passed with ``--py-files``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
