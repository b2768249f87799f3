"""Rule vectors for the column expressions, on small rows built here (odd rows included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedwatch.functions import csvtext
from feedwatch.functions.dates import business_date, name_date
from feedwatch.functions.links import link_ext, link_expired, link_prefix
from feedwatch.functions.text import norm_key, slug
from feedwatch.operators.links import extract_links
from feedwatch.plans import sinks
from feedwatch.sources import report_files


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


D = dt.date

DATE_CASES = [
    ("2 jun., 2026, 12:00 AM", D(2026, 6, 2)),
    ("2026-04-04 13:49:03.0000000", D(2026, 4, 4)),
    ("2026-04-04", D(2026, 4, 4)),
    ("04/04/2026 10:30:00", D(2026, 4, 4)),
    ("04-04-2026", D(2026, 4, 4)),
    ("3/4/2026", D(2026, 4, 3)),
    ("2026/4/3", D(2026, 4, 3)),
    ("2026-04-03T10:00:00", D(2026, 4, 3)),
    ("15 DEZ, 2025", D(2025, 12, 15)),
    ("2026-4-4", D(2026, 4, 4)),
    ("  04/04/2026  ", D(2026, 4, 4)),
    ("2 feb., 2026", None),
    ("2 jun 2026", None),
    ("20260404", None),
    ("1/4/26", None),
    ("", None),
    (None, None),
    ("31/02/2026", None),
    ("04/04/26", None),
    ("----------", None),
    ("n/a", None),
    ("5 mar.. 2026. 08:11 PM", None),
]


def test_business_dates(spark):
    got = one_col(spark, [c[0] for c in DATE_CASES], business_date)
    assert got == [c[1] for c in DATE_CASES]


def test_file_name_dates(spark):
    got = one_col(spark, ["r-05-06-2026.csv", "r-31-02-2026.csv", "r-2026-06-05.csv", None], name_date)
    assert got == [D(2026, 6, 5), None, None, None]


def test_match_keys(spark):
    got = one_col(spark, ["  Relatório    DIÁRIO ", None, "RES: [Sistema]  Serviços\tdo dia"], norm_key)
    assert got == ["relatorio diario", "", "res: [sistema] servicos do dia"]
    # Folding twice changes nothing.
    again = one_col(spark, got, norm_key)
    assert again == got


def test_slugs(spark):
    assert one_col(spark, ["Relatório Final!", "***"], slug) == ["relat_rio_final", "arquivo"]


def test_link_prefixes(spark):
    urls = [
        "https://h.example/x/report_services-AB12CD34.csv",
        "https://h.example/x/report_services-A-9f8e7d6c5b.csv",
        "https://h.example/x/report_services.csv",
        "https://h.example/x/report_services-01-06-2026.csv",
        "https://h.example/x/rel%20caf%C3%A9+x.csv?a=1",
    ]
    assert one_col(spark, urls, link_prefix) == [
        "report_services", "report_services", "report", "report_services_01_06_2026", "rel_caf_x",
    ]


def test_link_extensions(spark):
    urls = ["https://h.example/a.XLSX?x=1", "https://h.example/a.pdf", "https://h.example/a"]
    assert one_col(spark, urls, link_ext) == [".xlsx", ".csv", ".csv"]


def test_link_expiry(spark):
    url = "https://h.example/a.csv?X-Amz-Date=20260601T000000Z&X-Amz-Expires=3600"
    for now, expired in [("2026-06-01 01:00:00", False), ("2026-06-01 01:00:01", True)]:
        now_ts = F.to_timestamp(F.lit(now + "+0000"), "yyyy-MM-dd HH:mm:ssZ")
        assert one_col(spark, [url, "https://h.example/b.csv", url + "x"], lambda c: link_expired(c, now_ts)) == [
            expired, False, False,
        ]


def test_extract_links(spark):
    # Made-up mail bodies for the test.
    obj = "https://exports-u1.s3.sa-east-1.objstore.example/r/rel_x-01-06-2026.csv"
    html = (
        f'<p><a href="{obj}?a=1&amp;b=2">baixar</a> ou {obj}?a=1&amp;b=2 '
        f"ou truncado {obj}?a=1</p><!-- <a href='https://old.example/x'>x</a> -->"
        "<a href=https://other.example/page>site</a>"
    )
    rows = [
        (1, "a", "Agenda", "s", dt.datetime(2026, 6, 1), html, None),
        (2, "a", "Agenda", "s", dt.datetime(2026, 6, 1), None, f"Download: {obj}?z=9\r\n"),
        (3, "a", "Agenda", "s", dt.datetime(2026, 6, 1), "<p>sem link</p>", "nada"),
        (1, "a", "Agenda", "s", dt.datetime(2026, 6, 1), html, None),
    ]
    schema = "message_id long, account string, folder string, subject string, received_at timestamp_ntz, html_body string, text_body string"
    got = sorted(tuple(r) for r in extract_links(spark.createDataFrame(rows, schema)).collect())
    assert got == [
        (1, f"{obj}?a=1&b=2", False),
        (1, "https://other.example/page", False),
        (2, f"{obj}?z=9", True),
    ]


def test_quoted_split_and_decoding(spark):
    # Windows-1252 bytes: 0x93/0x94 are curly quotes, 0xE7 is c-cedilla.
    line = b'1;"a;b";\x93x\x94;Posi\xe7\xe3o;""'
    df = spark.createDataFrame([(bytearray(line),)], "line binary")
    text = csvtext.decode(F.col("line"), F.lit("cp1252"))
    row = df.select(csvtext.split_fields(text, F.lit(";")).alias("f"), csvtext.is_utf8(F.col("line")).alias("u")).first()
    assert row.f == ["1", "a;b", "“x”", "Posição", ""]
    assert row.u is False


@pytest.mark.parametrize("line,enc", [(b"\xef\xbb\xbfData;X", "utf-8"), (b"Data;X", "latin-1")])
def test_bom_is_dropped(spark, line, enc):
    df = spark.createDataFrame([(bytearray(line),)], "line binary")
    assert df.select(csvtext.decode(F.col("line"), F.lit(enc))).first()[0] == "Data;X"


def _decodes_as_cp1252(b: bytes) -> bool:
    try:
        b.decode("cp1252")
        return True
    except UnicodeDecodeError:
        return False


def test_cp1252_check_agrees_with_the_codec(spark):
    # Every single byte, plus lines that hide an undefined byte after valid text or at an odd offset.
    lines = [bytes([b]) for b in range(256)] + [b"Data;Valor\x81", b"a\x8d", b"ab\x90c", b"\x9d\x9d", b"", b"Posi\xe7\xe3o;1"]
    df = spark.createDataFrame([(bytearray(x),) for x in lines], "line binary")
    got = [r[0] for r in df.select(csvtext.is_cp1252(F.col("line"))).collect()]
    assert got == [_decodes_as_cp1252(x) for x in lines]


def test_maximal_links_agree_with_pairwise_check(spark):
    import random

    from feedwatch.operators.links import _clean, _maximal

    rng = random.Random(7)
    # Short strings over a tiny alphabet, so prefixes, repeats and empty strings are common.
    arrays = [[ "".join(rng.choice("ab/") for _ in range(rng.randint(0, 5))) for _ in range(rng.randint(0, 12))]
              for _ in range(300)] + [[], ["x"], ["x", "x"], ["a", "ab", "abc", "b"]]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, a array<string>")
    got = {r.i: sorted(r.m) for r in df.select("i", _clean(F.col("a")).alias("c")).select("i", _maximal(F.col("c")).alias("m")).collect()}
    for i, a in enumerate(arrays):
        links = {u for u in a if u.strip()}
        want = sorted(u for u in links if not any(v != u and v.startswith(u) for v in links))
        assert got[i] == want, (a, got[i], want)


def test_empty_and_long_fields_keep_their_place(spark):
    long = '"' + "x;" * 50_000 + '"'
    lines = [";a;b", ";;", "a;b", 'a;"b;""c""";', "", f"1;{long};2"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, x string")
    got = [r.f for r in df.select("i", csvtext.split_fields(F.col("x"), F.lit(";")).alias("f")).orderBy("i").collect()]
    assert got == [["", "a", "b"], ["", "", ""], ["a", "b"], ["a", 'b;"c"', ""], [""], ["1", "x;" * 50_000, "2"]]


def test_quotes_that_end_inside_a_field_are_text(spark):
    df = spark.createDataFrame([('"a"b;c',), ('x;"d;e"',), ('"a;b"c;d',)], "x string")
    assert [r.f for r in df.select(csvtext.split_fields(F.col("x"), F.lit(";")).alias("f")).collect()] == [['"a"b', "c"], ["x", "d;e"], ['"a', 'b"c', "d"]]


def test_header_is_split_by_the_first_delimiter_that_occurs(spark):
    rows = [("f", "", i, bytearray(x.encode())) for i, x in enumerate(["Unidade", '"a;b",Data,Valor', "Data do dia,Valor"])]
    lines = spark.createDataFrame(rows, "path string, sheet string, line_no long, line binary")
    found = report_files.header_locate(lines, report_files.csv_dialect_profile(lines)).first()
    assert (found.header_line_no, found.delimiter, found.date_column) == (1, ";", 'b",Data,Valor')


def test_keys_fold_every_compatible_character(spark):
    assert one_col(spark, ["Lệ phí", "ﬁnal ½", "ＡＢＣ", "№ 5"], norm_key) == ["le phi", "final 1⁄2", "abc", "no 5"]
