"""Normalisation of key values and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar.model import FILE_NAME_PREFIX, FILE_NAME_SUFFIX, MONTH


#: What counts as white space around a text value.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalized_double(col: Column | str) -> Column:
    """The value with -0.0 turned into 0.0; NaN and NULL unchanged.

    Grouping and joins already treat -0.0 and 0.0 as one value; this makes
    the stored member and sort order agree with them.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col == F.lit(0.0), F.lit(0.0)).otherwise(col)


def normalize_flag(col: Column | str = "store_and_fwd_flag") -> Column:
    """The store-and-forward flag trimmed of white space and upper-cased."""
    col = F.col(col) if isinstance(col, str) else col
    return F.upper(F.btrim(col, F.lit(WHITE_SPACE)))


def monthly_file_name(month: Column | str = MONTH) -> Column:
    """Name of the monthly file that delivers ``month`` ('YYYY-MM')."""
    month = F.col(month) if isinstance(month, str) else month
    return F.concat(F.lit(FILE_NAME_PREFIX), month, F.lit(FILE_NAME_SUFFIX))
