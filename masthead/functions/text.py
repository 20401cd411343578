"""Clean and normalize titles and publisher names."""

import unicodedata

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Unicode control characters: U+0000-001F and U+007F-009F.
CONTROL_CHARACTER_PATTERN = r"\p{Cc}"

# The Latin, Greek and Cyrillic blocks, whose accented letters fold to their base letter.
_FOLDED_CODE_POINTS = range(0x00C0, 0x0500)


def trim_quotes(text: Column) -> Column:
    """Trim all leading and trailing double quotes."""
    return F.btrim(text, F.lit('"'))


def strip_controls(text: Column) -> Column:
    """Remove all control characters."""
    return F.regexp_replace(text, CONTROL_CHARACTER_PATTERN, "")


def clean_name(text: Column) -> Column:
    """Trim outer quotes, then remove control characters. The result is not trimmed again."""
    return strip_controls(trim_quotes(text))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``strip_controls(text)`` as a temporary SQL function, which Spark inlines."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION strip_controls(text STRING) RETURNS STRING"
        f" DETERMINISTIC RETURN regexp_replace(text, r'{CONTROL_CHARACTER_PATTERN}', '')"
    )


def title_key(title: Column) -> Column:
    """Lowercase a title and collapse each run of punctuation and whitespace to a single space."""
    lowercased = F.replace(F.lower(title), F.lit("ς"), F.lit("σ"))
    return F.trim(F.regexp_replace(lowercased, r"[^\p{L}\p{M}\p{N}]+", " "))


def strip_accents(text: Column) -> Column:
    """Remove accents, handling both precomposed letters and combining marks."""
    letters = map(chr, _FOLDED_CODE_POINTS)
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    accented = "".join(
        letter for letter, base in base_letters.items() if letter != base
    )
    unaccented = "".join(base_letters[letter] for letter in accented)
    return F.regexp_replace(F.translate(text, accented, unaccented), r"\p{M}", "")


def grams(text: Column, length: int) -> Column:
    """Return the distinct character n-grams of ``length`` code points, without padding."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
    )
