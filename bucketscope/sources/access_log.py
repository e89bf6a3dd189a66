"""Server access logs: text lines to the 24 typed columns of the log schema.

Grammar (fields separated by one space): bucket owner, bucket name, the request time in
square brackets, remote IP, requester, request id, operation, key, the request URI in
double quotes or ``-``, HTTP status (digits or ``-``), error code, bytes sent, object
size, total time, turnaround time, referrer, user agent in double quotes or ``-``,
version id; then optionally six more tokens (host id, signature version, cipher suite,
auth type, endpoint, TLS version). Any further text is ignored. A line that does not fit
the grammar yields nulls in every column.

The whole grammar is one anchored regular expression, applied once per line: a single
``regexp_replace`` rewrites a matching line into its fields joined by a control
character, and ``split`` turns that into an array. Lines that already contain that
character (junk) take a slower path of one extraction per field, so every line is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketscope.functions.columns import evaluate_once, numeric_long, request_time

# Column names of the log schema, in line order.
LOG_FIELDS = (
    "bucketowner",
    "bucket_name",
    "requestdatetime",
    "remoteip",
    "requester",
    "requestid",
    "operation",
    "key",
    "request_uri",
    "httpstatus",
    "errorcode",
    "bytessent",
    "objectsize",
    "totaltime",
    "turnaroundtime",
    "referrer",
    "useragent",
    "versionid",
    "hostid",
    "sigv",
    "ciphersuite",
    "authtype",
    "endpoint",
    "tlsversion",
)
NUMERIC_FIELDS = ("bytessent", "objectsize")

_TOKEN = r"([^ ]*)"
_QUOTED_OR_DASH = r'("[^"]*"|-)'
_STATUS = r"(-|[0-9]*)"
# Groups 1-18 are the mandatory fields, group 19 the whole optional block (empty when
# absent) and groups 20-25 its six tokens.
LOG_PATTERN = (
    r"(?s)^"
    + " ".join(
        [_TOKEN, _TOKEN, r"\[(.*?)\]", _TOKEN, _TOKEN, _TOKEN, _TOKEN, _TOKEN, _QUOTED_OR_DASH, _STATUS]
        + [_TOKEN] * 6
        + [_QUOTED_OR_DASH, _TOKEN]
    )
    + "( "
    + " ".join([_TOKEN] * 6)
    + r")?.*$"
)
_GROUPS = 25
_OPTIONAL_BLOCK = 19
_SEP = "\u0001"
_REPLACEMENT = _SEP + _SEP.join(f"${i}" for i in range(1, _GROUPS + 1))


def _group_index(field_no: int) -> int:
    """Array index (in the split line) of 1-based field ``field_no``."""
    return field_no if field_no <= 18 else field_no + 1


def line_parts(line: Column, rewritten: Column) -> Column:
    """An array whose element ``i`` is capture group ``i`` of the grammar, or null if no match.

    ``rewritten`` is the line with its match replaced by the groups, each after a separator;
    a line that does not match stays as it is and so starts with none.
    """
    slow = F.array(F.lit(""), *[F.regexp_extract(line, LOG_PATTERN, i) for i in range(1, _GROUPS + 1)])
    has_sep = F.instr(line, _SEP) > 0
    return (
        F.when(has_sep & line.rlike(LOG_PATTERN), slow)
        .when(~has_sep & rewritten.startswith(_SEP), F.split(rewritten, _SEP, -1))
    )


def parse_fields(lines: DataFrame, fields: tuple[str, ...] = LOG_FIELDS, keep: tuple[str, ...] = ("log_file", "line_no")) -> DataFrame:
    """Parse the ``line`` column into the named log fields (only those are extracted).

    Also adds ``long_form`` (true when the six optional fields are present, null when the
    line does not parse), so callers can count line forms.
    """
    rewritten = F.regexp_replace("line", F.lit(LOG_PATTERN), F.lit(_REPLACEMENT))
    parts = evaluate_once(lines, rewritten, "_rewritten", tuple(dict.fromkeys((*keep, "line"))))
    parts = evaluate_once(parts, line_parts(F.col("line"), F.col("_rewritten")), "_p", keep)
    present = F.get(F.col("_p"), _OPTIONAL_BLOCK) != ""
    columns = [F.col(c) for c in keep]
    for name in fields:
        field_no = LOG_FIELDS.index(name) + 1
        value = F.get(F.col("_p"), _group_index(field_no))
        if field_no > 18:
            value = F.when(present, value)
        if name in NUMERIC_FIELDS:
            value = numeric_long(value)
        columns.append(value.alias(name))
    columns.append(present.alias("long_form"))
    return parts.select(*columns)


def parse_access_log(lines: DataFrame) -> DataFrame:
    """All 24 log columns, one row per line; unmatched lines give all-null fields."""
    return parse_fields(lines).drop("long_form")


def parsed_requests(lines: DataFrame, fields: tuple[str, ...], keep: tuple[str, ...] = ("log_file", "line_no")) -> DataFrame:
    """Only lines that fit the grammar, with the named fields and ``request_ts``.

    ``request_ts`` is the bracketed time without its last six characters (the offset),
    read as ``dd/MMM/yyyy:HH:mm:ss`` in UTC; the offset is discarded, not applied.
    """
    wanted = tuple(dict.fromkeys(("requestdatetime",) + tuple(fields)))
    parsed = parse_fields(lines, wanted, keep).filter(F.col("long_form").isNotNull())
    return parsed.withColumn("request_ts", request_time(F.col("requestdatetime")))
