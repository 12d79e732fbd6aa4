"""Parse CSV lines whose schema is not known in advance.

Spark's CSV reader applies one schema by position to all files, which would silently misalign the
columns of files with different headers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = '(?:[^"]++|"")*+'


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, stripping enclosing quotes and unescaping doubled quotes."""
    field_pattern = f',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
    fields = regexp_extract_all(concat(lit(","), line), lit(field_pattern), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line has an odd number of quotes, which suggests it was truncated."""
    return (length(line) - length(replace(line, lit('"')))) % 2 == 1


def _unquote(field: Column) -> Column:
    pattern = f'(?s)^"({_QUOTED_TEXT})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)
