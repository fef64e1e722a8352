"""Text normalisation.

``trim`` strips only U+0020 spaces (not tabs or no-break spaces), and title case starts a word
only after a space, so ``No-Show`` becomes ``No-show``. Both are Spark's built-in behaviour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip spaces at both ends; NULL stays NULL."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with the empty string turned into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word and lower-case the rest."""
    return F.initcap(_col(c))


def upper_trim(c: Column | str) -> Column:
    return F.upper(F.trim(_col(c)))
