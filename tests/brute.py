"""Plain-Python versions of the parsers and rules, written from their specifications.

They process one line at a time and are only meant to check the Spark jobs on small data.
"""

from __future__ import annotations

import re

INVENTORY_FIELDS = ("bucket", "key", "versionid", "islatest", "isdeletemarker", "size", "lastmodifieddate", "storageclass")


def split_csv(line: str) -> list[str]:
    """Comma-separated fields; a field opened by '"' runs to the next unescaped '"'."""
    fields = []
    i, n = 0, len(line)
    while True:
        buf = []
        if i < n and line[i] == '"':
            i += 1
            while i < n:
                c = line[i]
                if c == "\\" and i + 1 < n:
                    buf.append(line[i + 1])
                    i += 2
                elif c == '"':
                    i += 1
                    break
                else:
                    buf.append(c)
                    i += 1
        while i < n and line[i] != ",":
            buf.append(line[i])
            i += 1
        fields.append("".join(buf))
        if i < n and line[i] == ",":
            i += 1
            continue
        return fields


def inventory_row(line: str) -> dict:
    f = split_csv(line)
    return {name: (f[i] if i < len(f) else None) for i, name in enumerate(INVENTORY_FIELDS)}


LOG_NAMES = (
    "bucketowner bucket_name requestdatetime remoteip requester requestid operation key request_uri httpstatus "
    "errorcode bytessent objectsize totaltime turnaroundtime referrer useragent versionid hostid sigv "
    "ciphersuite authtype endpoint tlsversion"
).split()

_tok = r"[^ ]*"
_q = r'(?:"[^"]*"|-)'
_LOG = re.compile(
    "(?P<bucketowner>{t}) (?P<bucket_name>{t}) \\[(?P<requestdatetime>.*?)\\] (?P<remoteip>{t}) (?P<requester>{t}) "
    "(?P<requestid>{t}) (?P<operation>{t}) (?P<key>{t}) (?P<request_uri>{q}) (?P<httpstatus>-|[0-9]*) "
    "(?P<errorcode>{t}) (?P<bytessent>{t}) (?P<objectsize>{t}) (?P<totaltime>{t}) (?P<turnaroundtime>{t}) "
    "(?P<referrer>{t}) (?P<useragent>{q}) (?P<versionid>{t})"
    "(?: (?P<hostid>{t}) (?P<sigv>{t}) (?P<ciphersuite>{t}) (?P<authtype>{t}) (?P<endpoint>{t}) (?P<tlsversion>{t}))?"
    ".*".format(t=_tok, q=_q),
    re.S,
)


def _num(text):
    return int(text) if text is not None and re.fullmatch(r"[+-]?[0-9]+", text) and abs(int(text)) < 2**63 else None


def log_row(line: str) -> dict:
    m = _LOG.fullmatch(line)
    if m is None:
        return {name: None for name in LOG_NAMES}
    row = m.groupdict()
    row["bytessent"] = _num(row["bytessent"])
    row["objectsize"] = _num(row["objectsize"])
    return row
