"""Normalisation of person keys and dimension ids exported with inconsistent spellings.

Exports write the same id as ``20123456``, ``20123456.0`` or `` 20123456 ``, and missing ids
as ``""``, ``nan`` or ``None``. Every job joins on the normalised form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.text import strip

MISSING_KEY_TOKENS = ("", "nan", "None")


def normalize_key(col: Column) -> Column:
    """Strip white space, drop one trailing ``.0``; missing tokens become null."""
    trimmed = F.regexp_replace(strip(col), r"\.0$", "")
    return F.when(trimmed.isin(*MISSING_KEY_TOKENS), F.lit(None).cast("string")).otherwise(trimmed)
