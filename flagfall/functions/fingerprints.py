"""Hash fingerprints over multiple columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a null-aware 64-bit hash of the given columns.

    Spark's hash skips nulls, so a bitmask of null positions is included to distinguish (1, null) from (null, 1).
    """
    null_mask_sql = " + ".join(
        f"if({name} IS NULL, {2**bit}L, 0)" for bit, name in enumerate(columns)
    )
    return F.xxhash64(F.expr(null_mask_sql), *columns)
