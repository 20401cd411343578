"""Validate and parse two-field TSV lines with CSV quoting.

Spark's CSV reader repairs unescaped quotes and skips blank lines. Feeds that must be rejected for
these errors need the strict validation in this module.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with inner quotes doubled, or contains no quotes.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|[^"\t]*+)'
_FIELD_PAIR_PATTERN = rf"\A{_FIELD_PATTERN}\t{_FIELD_PATTERN}\z"


def is_pair(line: Column) -> Column:
    """Check for exactly two well-formed fields. Only lines with quotes need the regex."""
    has_one_tab = line.contains("\t") & (F.substring_index(line, "\t", 2) == line)
    return F.when(line.contains('"'), line.rlike(_FIELD_PAIR_PATTERN)).otherwise(
        has_one_tab
    )


def first_field(line: Column) -> Column:
    """Return the first field of a well-formed line, or null if it is empty and unquoted."""
    return _extract_field(line, quoted=line.startswith('"'), group=1, side=1)


def second_field(line: Column) -> Column:
    """Return the second field of a well-formed line, or null if it is empty and unquoted."""
    return _extract_field(line, quoted=line.endswith('"'), group=2, side=-1)


def _extract_field(line: Column, quoted: Column, group: int, side: int) -> Column:
    unescaped_field = F.replace(
        F.regexp_extract(line, _FIELD_PAIR_PATTERN, group), F.lit('""'), F.lit('"')
    )
    raw_field = F.substring_index(line, "\t", side)
    return F.when(quoted, unescaped_field).when(raw_field != "", raw_field)
