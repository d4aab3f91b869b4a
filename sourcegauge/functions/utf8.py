"""Counting invalid UTF-8 sequences, for the undecodable-files report.

Python's UTF-8 decoder reports each maximal invalid subpart (as the Unicode
standard defines it) as one error, the same unit Spark replaces with U+FFFD.
"""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sourcegauge.functions.shipping import ship_by_value

ship_by_value(__name__)

STATS_TYPE = T.StructType(
    [T.StructField("bad_sequences", T.LongType()), T.StructField("first_bad_offset", T.LongType())]
)


def utf8_error_stats(data: bytes) -> tuple[int, int | None]:
    """(number of maximal invalid subparts, offset of the first) of ``data``.

    The decoder calls the error handler once per maximal invalid subpart, so
    one linear pass finds them all.
    """
    offsets: list[int] = []

    def record(exc: UnicodeDecodeError):
        offsets.append(exc.start)
        return ("\ufffd", exc.end)

    codecs.register_error("sourcegauge.record", record)
    data.decode("utf-8", "sourcegauge.record")
    return len(offsets), (offsets[0] if offsets else None)


@F.pandas_udf(STATS_TYPE)
def _stats_udf(content: pd.Series) -> pd.DataFrame:
    counts, firsts = [], []
    for value in content:
        if value is None:
            counts.append(None)
            firsts.append(None)
            continue
        n, first = utf8_error_stats(bytes(value))
        counts.append(n)
        firsts.append(first)
    return pd.DataFrame(
        {"bad_sequences": pd.array(counts, dtype="Int64"), "first_bad_offset": pd.array(firsts, dtype="Int64")}
    )


def invalid_utf8_stats(content: Column) -> Column:
    return _stats_udf(content)
