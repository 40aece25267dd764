"""Deterministic ids for rows that jobs create, so reruns repeat them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def derived_id(kind: str, *parts: Column) -> Column:
    """A UUID-shaped id hashed from a row kind and its source key."""
    h = F.md5(F.concat_ws("|", F.lit(kind), *parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
