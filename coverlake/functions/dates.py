"""Date arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_in_years(birth_date: str, as_of: str) -> Column:
    """Return the age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = f"month({as_of}) * 100 + day({as_of}) < month({birth_date}) * 100 + day({birth_date})"
    return F.expr(f"year({as_of}) - year({birth_date}) - IF({before_birthday}, 1, 0)")
