"""ISSN validation and normalization. Loads treat ISSNs as opaque text; only audits parse them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISSN_PATTERN = r"\A[0-9]{4,6}-[0-9]{3}[0-9X]\z"

# Character positions, skipping the hyphen. Positions missing from a shorter ISSN count as 0.
_DIGIT_POSITIONS_FROM_END = (1, 2, 3, 4, 6, 7, 8, 9, 10, 11)


def has_issn_format(text: Column) -> Column:
    """Check that the text is four to six digits, a hyphen, three digits and a check character."""
    return text.rlike(_ISSN_PATTERN)


def is_valid_issn(text: Column) -> Column:
    """Check that the text matches the ISSN format and has a valid checksum.

    The check character has weight 1, with X representing 10. The other digits have weights 2, 3
    and so on from right to left. The weighted sum must be divisible by 11.
    """
    weighted_sum = sum(
        weight * (F.instr(F.lit("0123456789X"), F.substring(text, -position, 1)) - 1)
        for weight, position in enumerate(_DIGIT_POSITIONS_FROM_END, start=1)
    )
    return has_issn_format(text) & (weighted_sum % 11 == 0)


def normalize_issn(text: Column) -> Column:
    """Keep only digits and X (uppercased), and insert a hyphen before the last four characters."""
    characters = F.regexp_replace(F.translate(text, "x", "X"), "[^0-9X]", "")
    return F.regexp_replace(characters, "(.{4})$", "-$1")
