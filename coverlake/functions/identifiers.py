"""Business identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CLAIM_NUMBER_LENGTH = 24


def claim_number(source_id: str = "source_claim_id") -> Column:
    """Derive the warehouse claim number from the leading characters of the source system's id."""
    return F.substring(source_id, 1, CLAIM_NUMBER_LENGTH)


def contract_number(prefix: str, member_id: str = "member_id") -> Column:
    """Return the prefix followed by the member key, zero-padded to at least eight digits. Null if the key is null.

    A fixed-width ``lpad`` would truncate longer keys and could give two members the same number.
    """
    digits = F.col(member_id).cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(8)), "0")
    )
