"""Text expressions for splitting fields, strictly parsing integers and normalizing group names.

The patterns use possessive quantifiers, so they take linear time on very long values.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf';((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^;]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?+(.*+)'
_INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"
_OUTER_WHITESPACE_PATTERN = r"(?U)^\s++|(?<!\s)\s++\z"


def split_fields(line: Column) -> Column:
    """Split a line on unquoted semicolons, preserving the quotes in each field.

    A quote is special only at the start of a field; an unclosed quote runs to the end of the line.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ";"))


def unquote(field: Column) -> Column:
    """Unquote a field, unescaping doubled quotes and keeping any text after the closing quote."""
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)


def to_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null if it is malformed or out of range.

    Accepts only ASCII digits with an optional sign and surrounding spaces.
    """
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would only remove spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def extract_time_slot(group_name: Column) -> Column:
    """Extract the label before the first comma, stripped and with ASCII letters lowercased."""
    label = strip(F.substring_index(group_name, ",", 1))
    return F.translate(label, ascii_uppercase, ascii_lowercase)
