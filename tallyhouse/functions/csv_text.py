"""Parse an entire CSV file, stored in one string column, into records and cells.

Spark's `from_csv` expects one record per row and a fixed schema, but each uploaded file has its
own header. Supported dialect: an optional byte order mark; records end in LF, CRLF or the end of
the input; empty lines are skipped; a cell that starts with a quote may contain commas, line breaks
and doubled quotes; whitespace is not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching in linear time and constant stack space for any file size.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+{_UNQUOTED_PATTERN}'
_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
_CELL_AFTER_COMMA_PATTERN = rf",({_CELL_PATTERN})"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_QUOTED_PREFIX_PATTERN = rf'\A"({_QUOTED_CONTENT_PATTERN})"'
_SIMPLE_QUOTED_RECORD_PATTERN = r'\A"[^"]*+"(?:,"[^"]*+")*+\z'


def split_records(content: Column) -> Column:
    """Split CSV content into records, header first, without line terminators."""
    without_bom = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    return F.regexp_extract_all(
        F.coalesce(without_bom, content, F.lit("")), F.lit(_RECORD_PATTERN)
    )


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_CELL_AFTER_COMMA_PATTERN)
    )
    return F.when(record.contains('"'), raw_cells).otherwise(F.split(record, ","))


def unquote(cell: Column) -> Column:
    """Unquote and unescape a cell. Text after the closing quote is preserved."""
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_PREFIX_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(cell, _QUOTED_PREFIX_PATTERN, "")
    return F.when(cell.startswith('"'), F.concat(unescaped, suffix)).otherwise(cell)


def parse_record(record: Column) -> Column:
    """Parse a record into values, with fast paths for unquoted and simple fully quoted records."""
    inner = F.substring(record, 2, F.length(record) - 2)
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(record.rlike(_SIMPLE_QUOTED_RECORD_PATTERN), F.split(inner, '","'))
        .otherwise(F.transform(split_cells(record), unquote))
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted cell.

    The regex is skipped if the text ends in a quote that neither opens a cell nor is doubled.
    """
    is_closed = (
        text.endswith('"') & ~text.endswith('""') & ~text.endswith(',"') & (text != '"')
    )
    return ~is_closed & text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)


def has_unclosed_quote(records: Column) -> Column:
    """Check for an unclosed quote. It extends to EOF, so only the last record can contain one."""
    return ends_inside_quotes(F.try_element_at(records, F.lit(-1)))
