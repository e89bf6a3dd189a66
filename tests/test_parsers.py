import os

import pandas as pd
from pyspark.sql import functions as F

from bucketscope.sources.access_log import LOG_FIELDS, parse_access_log, parsed_requests
from bucketscope.sources.inventory_csv import read_inventory, split_fields

from brute import INVENTORY_FIELDS, inventory_row, log_row, split_csv

# Hand-made CSV lines; keys and values are made up for the test.
CSV_CASES = [
    ('"b","a/b/x.bin","v1","true","false","10","2025-01-01T00:00:00.000Z","STANDARD"', None),
    ('"b","a,b\\"c\\\\d","v1","true","false","1","t","S"', None),
    ('"b","open quote, runs to the end', None),
    ('"b","k","","true"', None),
    ('"b","k","v","true","false","1","t","S","extra","more"', None),
    ('unquoted,fields,here', None),
    ('"b","k"tail,x', None),
    ('"b","trailing backslash\\', None),
    ("", None),
    (",", None),
]


def test_split_matches_brute_force_on_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in CSV_CASES], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    lines = [c for c, _ in CSV_CASES]
    lines_df = spark.createDataFrame([("f", i + 2, c) for i, c in enumerate(lines)], "file_name string, line_no bigint, line string")
    parsed = {r.line_no: r for r in read_inventory(lines_df).collect()}
    for i, line in enumerate(lines):
        assert len(got[i]) == len(split_csv(line)), line
        want = inventory_row(line)
        row = parsed[i + 2]
        assert {k: row[k] for k in INVENTORY_FIELDS} == want, line


def test_header_line_skipped_and_empty_quoted_is_empty(spark):
    lines = spark.createDataFrame(
        [("f", 1, '"b","k","","true","false","1","t","S"'), ("f", 2, '"b","k","","true","false","","t",""')],
        "file_name string, line_no bigint, line string",
    )
    rows = read_inventory(lines).collect()
    assert len(rows) == 1
    assert rows[0].versionid == "" and rows[0].size == "" and rows[0].storageclass == ""


def test_inventory_parse_equals_brute_force(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "inventory_lines.parquet"))
    got = read_inventory(lines).toPandas().sort_values(["file_name", "line_no"]).reset_index(drop=True)
    raw = lines.filter("line_no > 1").toPandas().sort_values(["file_name", "line_no"]).reset_index(drop=True)
    want = pd.DataFrame([inventory_row(x) for x in raw["line"]])
    assert len(got) == len(want)
    for name in INVENTORY_FIELDS:
        a = got[name].tolist()
        b = want[name].tolist()
        assert a == b, name


def _log_cases():
    # Made-up log records in the server access log layout.
    base = (
        'own bkt [30/Jul/2025:00:00:00 +0000] 192.0.2.1 u1 r1 REST.GET.OBJECT a/b/x.bin "GET /a/b/x.bin HTTP/1.1" '
        '200 - 512 1024 9 8 "-" "cli/1.0 (linux)" -'
    )
    return [
        base,
        base + " h1 SigV4 c1 AuthHeader demo.example.com TLSv1.3",
        base + " h1 SigV4 c1 AuthHeader demo.example.com TLSv1.3 arn:ap Yes",
        base + " h1 SigV4 c1",
        base.replace("512 1024", "- -"),
        base.replace(" a/b/x.bin ", "  "),
        base.replace('"-"', '"a b"'),
        "garbage",
        "",
        base.replace("own", "own\u0001x") + " h1 SigV4 c1 AuthHeader demo.example.com TLSv1.3",
        base.replace("[30/Jul/2025:00:00:00 +0000]", "[30/Jul/2025:00:00:00 +0000] x]"),
    ]


def test_log_parse_cases(spark):
    cases = _log_cases()
    df = spark.createDataFrame([("f", i + 1, c) for i, c in enumerate(cases)], "log_file string, line_no bigint, line string")
    got = {r.line_no: r.asDict() for r in parse_access_log(df).collect()}
    for i, line in enumerate(cases):
        want = log_row(line)
        row = got[i + 1]
        assert {k: row[k] for k in LOG_FIELDS} == want, line
    assert got[1]["hostid"] is None and got[2]["tlsversion"] == "TLSv1.3" and got[4]["hostid"] is None
    assert got[5]["bytessent"] is None and got[5]["errorcode"] == "-"
    assert got[8]["bucketowner"] is None


def test_log_parse_equals_brute_force(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "access_lines.parquet"))
    got = parse_access_log(lines).toPandas().sort_values(["log_file", "line_no"]).reset_index(drop=True)
    raw = lines.toPandas().sort_values(["log_file", "line_no"]).reset_index(drop=True)
    want = [log_row(x) for x in raw["line"]]
    for name in LOG_FIELDS:
        a = [None if pd.isna(v) else v for v in got[name].tolist()]
        b = [w[name] for w in want]
        assert a == b, name


def test_request_time_drops_offset(spark):
    df = spark.createDataFrame(
        [("f", 1, 'o b [29/Jul/2025:23:59:59 -0500] ip u r REST.GET.OBJECT k "-" 200 - 1 1 1 1 "-" "-" -')],
        "log_file string, line_no bigint, line string",
    )
    row = parsed_requests(df, ("key",)).collect()[0]
    assert str(row.request_ts) == "2025-07-29 23:59:59"


def test_header_option_keeps_first_line(spark):
    # Made-up listing lines of a file without a header.
    lines = spark.createDataFrame(
        [("f", 1, '"b","k1","","true","false","1","t","S"'), ("f", 2, '"b","k2","","true","false","2","t","S"')],
        "file_name string, line_no bigint, line string",
    )
    assert [r.key for r in read_inventory(lines).collect()] == ["k2"]
    assert sorted(r.key for r in read_inventory(lines, header=False).collect()) == ["k1", "k2"]
