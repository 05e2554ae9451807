"""Expressions for parsing CSV lines.

Spark's CSV reader accepts unclosed quotes, does not distinguish too many fields from too few, and parses values such as
``1d`` or ``NaN`` as numbers. Ingestion must detect these cases, so it splits and casts lines with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, regexp_extract_all, split, when

from scoremill.functions.sql_text import literal

BIGINT = "bigint"
DOUBLE = "double"
STRING = "string"

# Field values treated as null, whether quoted or not.
NULL_VALUES = ("", "NA")

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'
_NUMBER_PATTERNS = {
    BIGINT: r"\A-?[0-9]++\z",
    DOUBLE: r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
}


def split_line(line_col: str) -> Column:
    """Split ``line_col`` into fields, preserving quotes. The result is null if a quote is unclosed."""
    line = col(line_col)
    extracted_fields = regexp_extract_all(concat(line, lit(",")), lit(rf"({_FIELD}),"))
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, extracted_fields
    )


def unquoted_sql(field: str) -> str:
    """Return SQL that strips a field's enclosing quotes and unescapes doubled quotes."""
    quoted_pattern = rf'\A"({_INSIDE_QUOTES})"'
    unquoted = f"""replace(regexp_replace({field}, {literal(quoted_pattern)}, {literal("$1")}), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unquoted}, {field})"""


def cell_sql(field: str) -> str:
    """Return SQL for a field's unquoted text, mapping ``NULL_VALUES`` to null."""
    null_markers = [*NULL_VALUES, *(f'"{text}"' for text in NULL_VALUES)]
    return f"if({field} IN ({', '.join(map(literal, null_markers))}), NULL, {unquoted_sql(field)})"


def typed_sql(cell: str, data_type: str) -> str:
    """Return SQL that parses a cell as ``BIGINT``, ``DOUBLE`` or ``STRING``, yielding null for invalid values."""
    if data_type == STRING:
        return cell
    return f"if({cell} RLIKE {literal(_NUMBER_PATTERNS[data_type])}, try_cast({cell} AS {data_type}), NULL)"
