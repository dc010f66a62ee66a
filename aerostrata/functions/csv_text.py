"""Parse CSV text stored in a column, for files whose column count is not known in advance.

``from_csv`` needs a fixed schema, so it can neither count a line's fields nor use each file's own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one field and its trailing comma. Possessive quantifiers avoid backtracking on long quoted text.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, unquoting them but otherwise leaving them unchanged."""
    fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)),
        _unquote,
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def parse_header_names(text: Column) -> Column:
    """Return the trimmed, lowercased column names on a file's first line, or an empty array if it is empty."""
    first_line = F.regexp_replace(
        F.substring_index(text, "\n", 1), r"\A\x{FEFF}|\r\z", ""
    )
    names = F.transform(
        split_fields(first_line), lambda name: F.lower(F.trim(name, F.lit(" \t")))
    )
    return F.when(first_line != "", names).otherwise(F.array())


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
