"""String expressions for names, headers and CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive code point ranges of the characters with the Unicode White_Space property.
_WHITESPACE_RANGES = (
    (0x09, 0x0D),
    (0x20, 0x20),
    (0x85, 0x85),
    (0xA0, 0xA0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITESPACE = "".join(
    chr(code) for first, last in _WHITESPACE_RANGES for code in range(first, last + 1)
)

# CSV field values that are treated as null.
NULL_VALUES = ("", "N/A")

# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack space on any line.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def sort_words(text: Column) -> Column:
    """Sort space-separated words by code point and join them with single spaces."""
    return F.array_join(F.sort_array(F.array_remove(F.split(text, " "), "")), " ")


def to_snake_case(header: Column) -> Column:
    """Lowercase a header, replace whitespace with underscores and remove punctuation."""
    underscored = F.regexp_replace(F.lower(header), r"\p{IsWhite_Space}+", "_")
    return F.regexp_replace(underscored, r"[^\p{L}\p{N}_]", "")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Return null if the line is malformed.

    ``from_csv`` is unsuitable because it needs the field count in advance and silently repairs stray quotes.
    """
    text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(f",({_CSV_FIELD_PATTERN})")
    )
    validated_fields = F.get(
        F.filter(F.array(fields), lambda matches: F.array_join(matches, ",") == text), 0
    )
    return F.when(line.contains('"'), validated_fields).otherwise(F.split(text, ","))


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a field returned by ``split_csv_line`` and unescape doubled quotes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_cell(text: Column, data_type: str) -> Column:
    """Parse a CSV field as a ``string``, ``int`` or ``double``. Return null if it is missing or invalid."""
    if data_type == "string":
        return F.when(~text.isin(*NULL_VALUES), text)
    # A plain cast would also accept Java literals such as 1.5f and 0x1p3, and is slow on invalid input.
    has_numeric_suffix = F.substring(F.rtrim(text), -1, 1).isin(*"0123456789.")
    return F.when(
        has_numeric_suffix & ~text.contains("x") & ~text.contains("X"),
        text.try_cast(data_type),
    )
