"""Column expressions for processing a transaction's sender and receiver in a single scan."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_account_roles() -> Column:
    """Explode a transaction into two (``role``, ``account``) rows: sender and receiver."""
    return F.posexplode(F.array("nameorig", "namedest")).alias("role", "account")


def is_sender() -> Column:
    return F.col("role") == 0


def account_pair() -> list[Column]:
    """Return sender and receiver sorted bytewise, so both directions give the same pair."""
    cols = ("nameorig", "namedest")
    return [F.least(*cols).alias("nameorig"), F.greatest(*cols).alias("namedest")]
