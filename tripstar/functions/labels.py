"""Code-to-name labels as one flat CASE expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar.model import OTHER_LABEL


def label(code: Column | str, labels: dict[int, str], default: str = OTHER_LABEL) -> Column:
    """Name of ``code`` in ``labels``; ``default`` for any other non-NULL code, NULL for NULL."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for key, name in labels.items():
        expr = F.when(code == key, F.lit(name)) if expr is None else expr.when(code == key, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return F.when(code.isNull(), F.lit(None).cast("string")).otherwise(expr)
