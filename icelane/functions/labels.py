"""Normalization of manually entered labels for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(label: Column | str) -> Column:
    """Lowercase a label and trim surrounding Unicode whitespace. Accents are preserved."""
    return F.lower(
        F.regexp_replace(label, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    )
