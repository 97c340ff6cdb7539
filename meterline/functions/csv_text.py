"""Column expressions for parsing single CSV lines with RFC 4180 quoting.

Spark's CSV reader tolerates malformed quoting and requires the same column order in all files.
These expressions let a job validate each line strictly against its own file's header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.columns import ColumnOrName, column

# Strings treated as null in delivered files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers avoid backtracking and stack growth on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    line = column(line)
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )

    def unquote_if_valid(matches: Column) -> Column:
        # The regex skips malformed text, so the joined matches equal the line only if it is valid.
        return F.when(
            F.array_join(matches, ",") == line, F.transform(matches, _unquote)
        )

    # Bind the fields to a lambda argument so that the regex is evaluated only once.
    return F.transform(F.array(fields), unquote_if_valid)[0]


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def normalized_name(name: ColumnOrName) -> Column:
    """Lowercase a header field and replace spaces with underscores, without trimming."""
    return F.replace(F.lower(column(name)), F.lit(" "), F.lit("_"))


def null_if_missing(field: ColumnOrName) -> Column:
    """Replace values in `MISSING_TOKENS` with null."""
    field = column(field)
    return F.when(~field.isin(*MISSING_TOKENS), field)


def is_decimal(field: ColumnOrName) -> Column:
    """Check whether the field is a decimal number with optional sign and exponent."""
    return column(field).rlike(_DECIMAL_PATTERN)


def is_bigint(field: ColumnOrName) -> Column:
    """Check whether the field is an optionally signed integer that fits in 64 bits."""
    field = column(field)
    return field.rlike(_INTEGER_PATTERN) & field.try_cast("bigint").isNotNull()


def infer_type_index(value: ColumnOrName) -> Column:
    """Return the `INFERRED_TYPES` index of the narrowest type that can hold a nullable value.

    A column takes the widest type among its values. A null widens an integer column to double,
    which is why sign correction applies to count columns with missing values.
    """
    value = column(value)
    return (
        F.when(is_bigint(value), 0)
        .when(value.isNull() | is_decimal(value), 1)
        .otherwise(2)
    )
