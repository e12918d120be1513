"""Strict parsing of CSV records stored in a string column.

``from_csv`` requires the same column order for all rows and silently repairs malformed quoting and
wrong field counts. The loaders need a per-file column order and must report those errors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# RFC 4180: a field is either quoted, with inner quotes doubled, or contains no quotes or commas.
# The quantifiers are possessive, so long fields cannot overflow the regex engine's stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}

# Narrowest to widest: each type accepts every value of the types before it.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def split_csv_records(text: Column) -> Column:
    """Split file contents into non-empty records on CR, LF or CRLF line endings."""
    return F.array_remove(F.split(text, r"[\r\n]+"), "")


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def strip_byte_order_mark(record: Column) -> Column:
    """Remove the byte order mark (BOM) that some editors add at the start of a file."""
    return F.when(
        record.startswith(BYTE_ORDER_MARK), F.substr(record, F.lit(2))
    ).otherwise(record)


def parse_field(field: Column, data_type: str) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or invalid.

    A plain cast would also accept padded numbers, ``NaN``, ``Infinity`` and ``1d``.
    """
    if data_type == "string":
        return F.when(field != "", field)
    return F.when(field.rlike(_NUMBER_PATTERNS[data_type]), field.try_cast(data_type))


def narrowest_type(field: Column) -> Column:
    """Infer the field's narrowest type as an index into ``TYPE_WIDENING_ORDER``; null if empty."""
    type_index = TYPE_WIDENING_ORDER.index
    as_bigint = field.try_cast("bigint")
    return (
        F.when(field == "", None)
        .when(~field.rlike(_DECIMAL_PATTERN), type_index("string"))
        .when(~field.rlike(_INTEGER_PATTERN) | as_bigint.isNull(), type_index("double"))
        .when(as_bigint.between(-(2**31), 2**31 - 1), type_index("int"))
        .otherwise(type_index("bigint"))
    )
