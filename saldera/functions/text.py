"""Free-text cleaning and tokenization."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_blank(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def map_codes(code: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map codes to labels by exact match, using ``default`` for unmapped codes."""
    case_expr = F.when(F.lit(False), default)
    for key, label in mapping.items():
        case_expr = case_expr.when(code == key, label)
    return case_expr.otherwise(default)


def words(text: Column) -> Column:
    """Split text on whitespace, commas and semicolons, and return the distinct words."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[^\p{IsWhite_Space},;]+"), 0)
    )


def keep_alphanumeric(text: Column) -> Column:
    """Keep only Unicode letters and digits."""
    return F.regexp_replace(text, r"[^\p{L}\p{N}]+", "")


def normalize_spaces(text: Column) -> Column:
    """Trim leading and trailing spaces and collapse consecutive spaces into one."""
    return F.trim(F.regexp_replace(text, " {2,}", " "))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"(?s)(?=([^\p{Cs}]..))"), 1)
    )
