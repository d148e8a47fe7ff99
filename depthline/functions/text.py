"""CSV field parsing. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the next field. Embedded quotes are doubled; truncation may leave a quote open.
FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
QUOTED_FIELD_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)\z'

# Matches a timestamp with "Z" appended. The "Z" applies only if there is no explicit time zone.
ZONED_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?))Z?$"
)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Lines without quotes use a plain comma split."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, QUOTED_FIELD_PATTERN, "$1$2"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(FIELD_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_number(field: Column) -> Column:
    """Parse a decimal number. A plain cast would also accept "inf", hex, and Java's "1f" and "1d"."""
    return F.when(~field.rlike("[dDfFxX]"), field).try_cast("double")


def is_lossless_double(field: Column) -> Column:
    """Return whether a field converts to double losslessly (false for "007" or a 19-digit ID)."""
    is_plain_number = field.rlike(r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d{1,2})?\z")
    significant_digits = F.btrim(F.regexp_replace(field, r"[eE].*|\D", ""), F.lit("0"))
    # Doubles preserve 15 significant digits but are serialized with up to 17.
    n_digits = F.when(field.rlike("[.eE]"), F.length(significant_digits) - 2).otherwise(
        F.length(field)
    )
    return (field == "NaN") | is_plain_number & (n_digits <= 15)


def parse_timestamp(field: Column) -> Column:
    """Parse a timestamp with optional fractional seconds and zone offset, defaulting to UTC."""
    with_zone = F.regexp_extract(
        F.concat(F.trim(field), F.lit("Z")), ZONED_TIMESTAMP_PATTERN, 1
    )
    return F.nullif(with_zone, F.lit("")).try_cast("timestamp")


def parse_field(field: Column, dtype: str) -> Column:
    """Parse a field as Spark type `dtype`. Strings keep case and whitespace, or are null if empty."""
    if dtype == "string":
        return F.when(field != "", field)
    if dtype == "timestamp":
        return parse_timestamp(field)
    return parse_number(field) if dtype == "double" else field.try_cast(dtype)
