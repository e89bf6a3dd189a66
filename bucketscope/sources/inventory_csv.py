"""Inventory listings: CSV text lines to the eight string columns of the listing schema.

The parser runs entirely in JVM expressions (regular expressions and string functions),
so it stays inside whole-stage code generation and needs no Python worker.

CSV dialect: fields are separated by commas outside quotes. A field that opens with a
double quote runs to the next unescaped double quote, which is dropped; inside it a
backslash makes the next character literal. A quote left open runs to the end of the line.
Missing fields are null, extra fields are ignored, and a quoted empty field is ``""``.
Values stay text: nothing is trimmed, case-folded or percent-decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketscope.functions.columns import evaluate_once

# Column names of a listing data line, in file order.
INVENTORY_FIELDS = (
    "bucket",
    "key",
    "versionid",
    "islatest",
    "isdeletemarker",
    "size",
    "lastmodifieddate",
    "storageclass",
)

# The body of a quoted field: runs of ordinary characters and backslash escapes. Written
# with possessive quantifiers so that long keys cannot blow the regex engine's stack.
_QUOTED_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
# One raw field: a quoted body with its optional closing quote and any text up to the next
# comma, or an unquoted run of non-comma characters.
_RAW_FIELD = r'"' + _QUOTED_BODY + r'"?[^,]*|[^,]*'
# Every field of a line, in order, each after a comma. The line gets a leading comma so
# that every match is non-empty (after an empty match the regex engine skips a character).
_FIELDS = r"(?s),(" + _RAW_FIELD + r")"
_QUOTED_PARTS = r'(?s)^"(' + _QUOTED_BODY + r')"?(.*)$'


def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line as an array of strings (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELDS), 1)


def decode_field(raw: Column) -> Column:
    """Strip the quotes of one raw field and resolve its backslash escapes.

    The common case, a quoted field without escapes or inner quotes, is a plain substring;
    only the rest pays for a regular expression.
    """
    length = F.length(raw)
    inner = F.call_function("substr", raw, F.lit(2), length - 2)
    starts_quoted = raw.startswith('"')
    plain_quoted = (
        starts_quoted
        & (length >= 2)
        & raw.endswith('"')
        & (F.instr(inner, '"') == 0)
        & (F.instr(raw, "\\") == 0)
    )
    body = F.regexp_extract(raw, _QUOTED_PARTS, 1)
    tail = F.regexp_extract(raw, _QUOTED_PARTS, 2)
    unescaped = F.concat(F.regexp_replace(body, r"(?s)\\(.)", "$1"), tail)
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(~starts_quoted, raw)
        .when(plain_quoted, inner)
        .otherwise(unescaped)
    )


def parse_inventory_lines(
    lines: DataFrame, keep_field_count: bool = False, header: bool = True, keep: tuple[str, ...] = ("file_name", "line_no")
) -> DataFrame:
    """Parse ``inventory_lines`` rows into the listing columns.

    With ``header`` (the default), line 1 of every file is skipped, header or not, as
    listing readers configured with a one-line header do. Output: the ``keep`` columns and
    the eight string columns (plus ``field_count`` when asked for, used to validate
    lines on ingest).
    """
    data = lines.filter(F.col("line_no") > 1) if header else lines
    raw = evaluate_once(data, split_fields(F.col("line")), "_fields", keep)
    columns = [F.col(name) for name in keep]
    columns += [decode_field(F.get(F.col("_fields"), i)).alias(name) for i, name in enumerate(INVENTORY_FIELDS)]
    if keep_field_count:
        columns.append(F.size("_fields").alias("field_count"))
    return raw.select(*columns)


def read_inventory(lines: DataFrame, header: bool = True, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """The listing table: file_name, line_no and the eight string columns, one row per data line.

    ``header=False`` keeps line 1 of each file, for listings delivered without a header.
    """
    return parse_inventory_lines(lines, header=header, keep=keep)
