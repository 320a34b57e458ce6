"""Data skew detection for the logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmeter.operators.slicing import Slicing
from labmeter.views.events import DEVICE_KEY


def hot_device_slicing(*interval_dfs: DataFrame) -> Slicing:
    """Compute time slices for devices that are hot keys in these intervals, such as shared virtual devices."""
    intervals = reduce(
        DataFrame.union, [df.select(*DEVICE_KEY, "start", "end") for df in interval_dfs]
    )
    return Slicing.measure(intervals, DEVICE_KEY, F.explode(F.array("start", "end")))
