"""Serialization helper that lets executors run this package's Python task functions without installing it."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value instead of by reference, so they are serialized with each task."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
