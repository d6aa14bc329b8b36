"""Python column functions, for logic that has no JVM expression.

They run as Arrow-batched pandas UDFs: whole column batches cross to Python at once, never one
value at a time. Prefer the native expressions where they exist (``quarry.plans.flights.size_class``
is the native form of ``size_class_udf``); these remain for comparison and for custom rules.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def size_class_udf(count: Column, small: int = 400, large: int = 1000) -> Column:
    """'Small' below ``small``, 'Large' from ``large`` on, 'Medium' between (NULL stays NULL)."""

    @F.pandas_udf("string")
    def classify(c: pd.Series) -> pd.Series:
        out = pd.Series("Medium", index=c.index, dtype="object")
        out[c < small] = "Small"
        out[c >= large] = "Large"
        out[c.isna()] = None
        return out

    return classify(count)
