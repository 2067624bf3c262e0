"""Permissive parsing of raw text. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Matches a UTF-8 byte-order mark, whether decoded correctly or as Latin-1.
BYTE_ORDER_MARK = "^(?:\N{BYTE ORDER MARK}|ï»¿)"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long cells.
_QUOTED_CELL = '"[^"]*+(?:""[^"]*+)*+"'
_RECORD_CELL = rf"(?>{_QUOTED_CELL}(?![^,\r\n])|[^,\r\n]*+)"

_NUMBER = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})?\s*\z"
_PLAIN_INTEGER = r"^ *([+-]?[0-9]+)(?:\.0)? *\z"
_YEAR = "(?!0000)[0-9]{4}"
_MINUTES_AND_SECONDS = ":[0-9]{2}(?::[0-9]{2})?"
_ISO_TIME = rf"^ *{_YEAR}-[0-9][0-9]-[0-9][0-9] [0-9][0-9]{_MINUTES_AND_SECONDS} *\z"
_MONTH_FIRST_TIME = (
    rf"^ *([0-9][0-9]?)/([0-9][0-9]?)/({_YEAR}) ([0-9][0-9]?{_MINUTES_AND_SECONDS}) *\z"
)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark from ``text``."""
    return F.regexp_replace(text, BYTE_ORDER_MARK, "")


def csv_records(document: Column) -> Column:
    """Split a CSV document into its non-empty records. Quoted cells may span multiple lines."""
    return F.regexp_extract_all(
        document, F.lit(rf"(?=[^\r\n]){_RECORD_CELL}(?:,{_RECORD_CELL})*+"), 0
    )


def split_csv_record(record: Column) -> Column:
    """Split a CSV record into a variable-length array of cells, preserving quotes. See :func:`cell_text`."""
    quote_aware = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_QUOTED_CELL}(?![^,])|[^,]*+)"), 1
    )
    return F.when(record.contains('"'), quote_aware).otherwise(F.split(record, ","))


def cell_text(cell: Column) -> Column:
    """Return the unquoted, unescaped value of a cell, or null if it is empty."""
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)


def parse_header_names(header: Column) -> Column:
    """Parse a header into trimmed, lowercase column names, replacing each space with an underscore."""

    def normalize_name(cell: Column) -> Column:
        name = strip_byte_order_mark(F.coalesce(cell_text(cell), F.lit("")))
        return F.translate(F.lower(F.regexp_replace(name, r"^\s+|\s+\z", "")), " ", "_")

    return F.transform(split_csv_record(strip_byte_order_mark(header)), normalize_name)


def cell_at(cells: Column, position: Column) -> Column:
    """Return the cell value at a 1-based ``array_position`` index, or null if the index is 0 (not found)."""
    return cell_text(F.get(cells, (position - 1).cast("int")))


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer, allowing a sign, surrounding spaces and the ``.0`` suffix that spreadsheets append."""
    return F.regexp_extract(text, _PLAIN_INTEGER, 1).try_cast(data_type)


def rounded_number(text: Column, data_type: DataType) -> Column:
    """Parse a decimal number as ``data_type``, rounding half away from zero."""
    decimal_type = (
        data_type if isinstance(data_type, DecimalType) else DecimalType(38, 0)
    )
    return F.when(text.rlike(_NUMBER), text.try_cast(decimal_type).try_cast(data_type))


def whole_number(text: Column, data_type: DataType) -> Column:
    """Parse a decimal number whose fractional part is zero."""
    number = rounded_number(text, DecimalType(38, 18))
    return F.coalesce(
        text.try_cast(data_type), F.when(number % 1 == 0, number.try_cast(data_type))
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm``, with optional seconds, as ``timestamp_ntz``."""
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def ledger_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` or ``M/d/yyyy H:mm``, with optional seconds, as ``timestamp_ntz``."""
    reordered = F.when(
        text.rlike(_MONTH_FIRST_TIME),
        F.regexp_replace(text, _MONTH_FIRST_TIME, "$3-$1-$2 $4"),
    )
    return F.coalesce(parse_iso_timestamp(text), reordered.try_cast("timestamp_ntz"))
