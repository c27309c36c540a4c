"""Split CSV lines into cells and parse the cells as numbers.

Spark's CSV reader needs a fixed column count, conflates empty and missing cells, and parses ``3d``
as a number. All three would break validation, so lines are read as text and split here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Possessive quantifiers avoid backtracking and stack overflows on long cells.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'
_QUOTED_CELL_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
_NUMBER_PATTERN = (
    r"(?i)\A[-+]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[-+]?[0-9]++)?|inf|infinity)\z"
)
_NAN_PATTERN = r"(?i)\A[-+]?nan\z"
_NUMERIC_LINE_PATTERN = r"\A[0-9., ]*+\z"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def _unquote(cell: Column) -> Column:
    content = replace(
        regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)
    return when(cell.startswith('"'), concat(content, suffix)).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a line into cells, unquoted but otherwise unchanged. Empty cells are empty strings."""
    raw_cells = regexp_extract_all(concat(lit(","), line), lit("," + _CELL_PATTERN))
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def first_cell(line: Column) -> Column:
    """Return the first element of ``split_cells`` without splitting the rest of the line."""
    return when(
        line.startswith('"'), _unquote(regexp_extract(line, rf"\A{_CELL_PATTERN}", 1))
    ).otherwise(substring_index(line, ",", 1))


def parse_number(cell: Column) -> Column:
    """Trim and parse a decimal, ``nan``, ``inf`` or ``infinity``; return null for other text."""
    text = trimmed(cell)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")).when(
        text.rlike(_NAN_PATTERN), float("nan")
    )


def parse_numbers(line: Column, cells: Column) -> Column:
    """Apply ``parse_number`` to each cell, with a cast as the fast path for plain numeric lines."""
    return when(
        line.rlike(_NUMERIC_LINE_PATTERN), cells.try_cast("array<double>")
    ).otherwise(transform(cells, parse_number))
