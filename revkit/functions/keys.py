"""Keyed, partition-independent hashing for samples and splits.

``df.sample`` and ``df.randomSplit`` draw per partition, so the same seed picks other rows
when the input is laid out differently.  These expressions decide membership from the row's
own key instead: u = first 8 hex digits of md5('<seed>:<key>') read as an unsigned 32-bit
integer, divided by 2**32.  The result depends on nothing but the key and the seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(*cols: Column) -> Column:
    """Join key parts with ``|``, each part as text and a null part as empty text."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def unit_hash(seed: int, key: Column) -> Column:
    """A value in [0, 1) from md5 of ``'<seed>:' + key``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
