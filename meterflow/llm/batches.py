"""The size of the batches in which texts reach Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with its session's Arrow batches limited by size.

    Batches are limited by rows only unless told otherwise, and ten thousand long texts
    do not fit in memory. A smaller limit that is already set stays.
    """
    conf = docs.sparkSession.conf
    known = conf.get(_LIMIT, None) or ""
    if not known.isdigit() or not 0 < int(known) <= BATCH_BYTES:
        conf.set(_LIMIT, str(BATCH_BYTES))
    return docs
