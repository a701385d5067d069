"""Column expressions for the fund codes used by the price system and the broker's registries."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, lit, when


def id_to_code(numeric_id: Column) -> Column:
    """Cast a fund or client id to a code. Codes compare as strings, so ``'007'`` is not fund 7."""
    return numeric_id.cast("string")


def code_to_id(code: Column) -> Column:
    """Parse a code as an id, returning null unless it round-trips to the same string."""
    numeric_id = code.try_cast("bigint")
    return when(id_to_code(numeric_id) == code, numeric_id)


def strip_check_digit(account_code: Column) -> Column:
    """Remove an account number's trailing check digit, returning null if nothing remains."""
    text = account_code.cast("string")
    return when(length(text) > 1, left(text, length(text) - 1))


def equals_exactly(code: Column, text: str) -> Column:
    """Check that a code equals ``text``, including case and trailing spaces, for any data source.

    Spark pushes a plain equality down to the source, and SQL databases often ignore both. The
    equality still narrows the scan; the second predicate cannot be pushed down, so Spark applies it.
    """
    return (code == text) & lit(text).startswith(code)
