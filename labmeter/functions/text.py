"""String expressions for formatting names, labels and lists in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike, as_column


def in_domain(address: ColumnLike, domain: str) -> Column:
    """Return whether an address ends with ``domain``, ignoring case."""
    return F.lower(address).endswith(domain.lower())


def os_and_version(os: ColumnLike = "os", version: ColumnLike = "os_version") -> Column:
    """Format the OS and version, e.g. ``iOS 10.3.1``. Return null if either is null."""
    return F.concat(os, F.lit(" "), version)


def os_major_version(
    os: ColumnLike = "os", version: ColumnLike = "os_version"
) -> Column:
    """Truncate the full OS label at its first dot, e.g. ``iOS 10``, even if the dot is in the OS name."""
    return F.substring_index(os_and_version(os, version), ".", 1)


def remove_commas(text: ColumnLike) -> Column:
    """Remove commas from report text, for consumers that split lines without handling quotes."""
    return F.replace(text, F.lit(","))


def modified_label(is_modified: ColumnLike) -> Column:
    return F.when(as_column(is_modified), "Yes").otherwise("")


def role_list(names: ColumnLike) -> Column:
    """Format role names as ``a,b``, or return null if there are none."""
    return _join_or_null(names, ",")


def wrapped_role_list(names: ColumnLike) -> Column:
    """Format role names as ``;a;b;`` so that ``;a;`` matches an exact role. Return null if there are none."""
    return F.concat(F.lit(";"), _join_or_null(names, ";"), F.lit(";"))


def group_list(names: ColumnLike) -> Column:
    """Format group names as ``a;b``, or return null if there are none."""
    return _join_or_null(names, ";")


def _join_or_null(names: ColumnLike, separator: str) -> Column:
    return F.when(F.array_max(names).isNotNull(), F.array_join(names, separator))
