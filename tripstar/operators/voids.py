"""Voided trips cancelled against the charges that they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.model import MONEY_COLUMNS
from tripstar.operators.copies import count_copies


def net_voided_trips(trips: DataFrame) -> DataFrame:
    """The trips left once each void and one charge that it reverses are taken out.

    A void has a negative total.  It reverses a charge with the opposite amount in every money column
    and equal values in all others, where NULL equals NULL and NaN equals NaN.  Of repeated rows, as many
    go as there are pairs; a void without a charge stays.  The sum of all totals does not change.

    Voids and charges meet in one count, as both are counted under the amounts of the charge.
    """
    is_void = F.coalesce(F.col("total_amount") < 0, F.lit(False))
    money = [c for c in trips.columns if c in MONEY_COLUMNS]
    as_charge = {c: F.when(is_void, -F.col(c)).otherwise(F.col(c)) for c in money}
    counts = count_copies(
        trips.withColumns({**as_charge, "__void": is_void}),
        trips.columns,
        {"__charges": F.count_if(~F.col("__void")), "__voids": F.count_if("__void")},
    )
    surplus = (F.col("__charges") - F.col("__voids")).cast("int")
    left = counts.where(surplus != 0).withColumn("__sign", F.explode(F.array_repeat(F.signum(surplus), F.abs(surplus))))
    return left.select(*((F.col(c) * F.col("__sign")).alias(c) if c in money else F.col(c) for c in trips.columns))
