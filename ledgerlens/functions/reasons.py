"""Top attributions of an explanation vector as reason records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import DIRECTION_DOWN, DIRECTION_UP, FEATURE_NAMES


def top_reasons(shap: Column, names=FEATURE_NAMES, top_n: int = 3, digits: int = 4) -> Column:
    """The ``top_n`` largest attributions by absolute value as (feature, contribution, direction).

    Equal absolute values put the higher position first.  A null vector gives null.
    """
    keyed = F.transform(shap, lambda v, i: F.struct(F.abs(v).alias("a"), i.alias("i"), v.alias("v")))
    ranked = F.slice(F.sort_array(keyed, asc=False), 1, top_n)
    name_array = F.array(*[F.lit(n) for n in names])
    return F.transform(
        ranked,
        lambda r: F.struct(
            F.element_at(name_array, r["i"] + 1).alias("feature"),
            F.round(r["v"], digits).alias("contribution"),
            F.when(r["v"] > 0, F.lit(DIRECTION_UP)).otherwise(F.lit(DIRECTION_DOWN)).alias("direction"),
        ),
    )
