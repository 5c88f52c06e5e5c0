"""String expressions for handling empty values and validating and normalizing e-mail addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    substring_index,
    trim,
    when,
)

from mailwake.functions import ColumnOrName

# Sentinels the provider uses for missing values, in addition to null. Whitespace counts as a value.
EMPTY_SENTINELS = ("", "0")


def has_value(column: str) -> Column:
    """Return whether the string is neither null nor a missing-value sentinel. Never returns null."""
    return expr(f"{column} IS NOT NULL AND {column} NOT IN {EMPTY_SENTINELS}")


def null_to_empty(column: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(column, lit(""))


def is_valid_email(email: ColumnOrName) -> Column:
    """Return whether the trimmed value has exactly one ``@`` with text on both sides."""
    return trim(email).rlike(r"\A[^@]+@[^@]+\z")


def normalize_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an e-mail address. Return null if it is invalid."""
    return when(is_valid_email(email), lower(trim(email)))


def extract_email_domain(email: ColumnOrName) -> Column:
    """Return the domain of an e-mail address, or null if the address is invalid."""
    return substring_index(normalize_email(email), "@", -1)
