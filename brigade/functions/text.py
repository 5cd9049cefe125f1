"""Text comparison rules.

Text keys (names, phones, e-mails, usernames) compare with trailing spaces removed and
case ignored; such a key is called folded. Listings sort on the lower-cased text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(col) -> Column:
    """Folded text key: trailing spaces removed, then lower case."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(col))


def sort_key(col) -> Column:
    """Case-insensitive sort key."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(col)


def contains_ci(col, text: str) -> Column:
    """True when `col` contains `text`, ignoring case; null text never matches."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(col).contains(F.lower(F.lit(text))), F.lit(False))


def starts_with_ci(col, prefix: str) -> Column:
    """True when `col` begins with `prefix`, ignoring case; leading spaces count."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.startswith(F.lower(col), F.lower(F.lit(prefix))), F.lit(False))


def blank_to_null(col) -> Column:
    """An empty string becomes null; anything else is kept."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)
