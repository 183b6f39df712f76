"""Column functions: decoding and encoding messages, brands, cleaning and time helpers."""

import datetime as dt

from pyspark.sql import functions as F

from plaintive.functions.links import brand_from_link
from plaintive.functions.text import clean_text, normalize_brand, strip_white
from plaintive.functions.times import collected_date, parse_collected_utc, seconds_between, utc_date, utc_text, week_start
from plaintive.functions.wire import decode_value, encode_record, is_json_object
from plaintive.operators.topic import decode_quality


def test_decode_values(spark):
    # Made-up messages, several of them deliberately malformed.
    cases = [
        ('{"baslik": "Paket gelmedi", "metin": "İki haftadır bekliyorum", "link": "https://h/acme/x", "timestamp": "2024-01-05 09:30:00"}',
         ("Paket gelmedi", "İki haftadır bekliyorum", "https://h/acme/x", "2024-01-05 09:30:00")),
        ('{"baslik":"x","extra":1}', ("x", None, None, None)),
        ('{"baslik":5}', ("5", None, None, None)),
        ('{"baslik": {"a": [1, 2]}, "link": true}', ('{"a":[1,2]}', None, "true", None)),
        ('{"baslik": [1.10, 1E5, {"a": -0.50, "b": "1.10"}], "metin": 1.10, "link": "[1.10"}', ('[1.10,1E5,{"a":-0.50,"b":"1.10"}]', "1.10", "[1.10", None)),
        ('{"baslik": "\\u00017", "extra": 1}', ("\u00017", None, None, None)),
        ('{"link": null, "metin": "\\u00e7ay  "}', (None, "çay  ", None, None)),
        ('oops', (None,) * 4),
        ('', (None,) * 4),
        (None, (None,) * 4),
        ('[{"baslik":"a"}]', (None,) * 4),
        ('{"baslik":"a"} trailing', (None,) * 4),
        ('{"baslik":"a"}, {"baslik":"b"}', (None,) * 4),
        ("{'baslik':'a'}", (None,) * 4),
        ('{"baslik":"a"', (None,) * 4),
        ('{"baslik":NaN}', (None,) * 4),
    ]
    df = spark.createDataFrame([(i, None if v is None else bytearray(v.encode())) for i, (v, _) in enumerate(cases)],
                               "i int, value binary")
    got = {r.i: tuple(r.d) for r in df.select("i", decode_value("value").alias("d")).collect()}
    for i, (_, expected) in enumerate(cases):
        assert got[i] == expected, cases[i][0]


def test_json_object_check_rejects_trailing_content(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1}]', '{"a":1}],[{"b":2}', '[1]', '1', '{"a":1} {"b":2}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_json_object("t")).collect()]
    assert got == [True, True, False, False, False, False, False]


def test_encode_round_trip(spark):
    # Made-up records with Turkish letters, emoji, control characters, quotes and NULLs.
    rows = [("Çok kötü 😡", 'satır 1\nsatır 2\t"alıntı" \\ /', "https://h/acme/x", "2025-01-01 00:00:00"),
            (None, None, None, None), ("\u0001\u001f", "", "https://h/", None)]
    df = spark.createDataFrame(rows, "title string, body string, link string, collected_at string")
    enc = df.select(encode_record().alias("value"))
    values = [r.value for r in enc.collect()]
    assert values[1] == '{"baslik":null,"metin":null,"link":null,"timestamp":null}'
    assert "😡" in values[0] and "\\n" in values[0] and "\n" not in values[0] and "\\/" not in values[0]
    back = enc.select(decode_value(F.col("value").cast("binary")).alias("d")).select("d.*")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_brand_from_link(spark):
    links = ["https://h/acme-kargo/x", "https://h/ACME-KARGO/y", "https://h/zzz?x=1", "https://h/", "https://h",
             "broken-12", None]
    df = spark.createDataFrame([(x,) for x in links], "link string")
    got = [r[0] for r in df.select(brand_from_link("link")).collect()]
    assert got == ["acme-kargo", "ACME-KARGO", "zzz?x=1", "", None, None, None]


def test_clean_text(spark):
    # Made-up bodies, including the sentinels and odd white space.
    bodies = ["Metin bulunamadı", "Bağlantı Hatası", None, "  a \t\r\n b  ", "  ", "x  y", " Metin bulunamadı",
              "é 😀"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(clean_text("body")).collect()]
    assert got == [None, None, None, "a b", "", "x  y", "Metin bulunamadı", "é 😀"]


def test_brand_normalisation_and_white_space(spark):
    df = spark.createDataFrame([("  ACME Kargo ",), ("İSTANBUL",), (None,)], "b string")
    got = [r[0] for r in df.select(normalize_brand("b")).collect()]
    assert got == ["acme kargo", "i̇stanbul", None]
    w = spark.createDataFrame([("\t  x y \n",)], "t string").select(strip_white("t")).first()[0]
    assert w == "x y"


def test_times_are_zone_independent(spark):
    df = spark.createDataFrame([("2025-03-10 11:22:43",), ("2025-13-01 10:00:00",), ("",), (None,), ("2025-3-10 11:22:43",)],
                               "c string")
    got = df.select(parse_collected_utc("c").alias("t"), collected_date("c").alias("d")).collect()
    assert got[0].d == dt.date(2025, 3, 10) and all(r.t is None and r.d is None for r in got[1:])
    ts = spark.sql("SELECT TIMESTAMP'2025-03-10 23:59:59.9 UTC' AS b, TIMESTAMP'2025-03-10 00:00:01 UTC' AS c")
    r = ts.select(utc_date("b").alias("day"), utc_text("b").alias("txt"), seconds_between("b", "c").alias("lag"),
                  seconds_between("c", "b").alias("neg")).first()
    assert (r.day, r.txt, r.lag, r.neg) == (dt.date(2025, 3, 10), "2025-03-10 23:59:59", 86398, -86398)
    weeks = spark.createDataFrame([(dt.date(2025, 1, d),) for d in (5, 6, 7, 12)], "d date").select(week_start("d"))
    assert [r[0] for r in weeks.collect()] == [dt.date(2024, 12, 30), dt.date(2025, 1, 6), dt.date(2025, 1, 6),
                                               dt.date(2025, 1, 6)]


def test_json_object_check_on_long_bodies(spark):
    big = '{"metin":"' + ("satır\\n" * 20000) + "ç" * 50000 + '"}'
    texts = [big, '{"a":"x\ty"}', '{"a":"q\\"b"}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(is_json_object("t")).collect()] == [True, False, True]


def test_strip_white_matches_unicode_white_space(spark):
    chars = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    samples = [chars + "a b" + chars, "﻿x﻿", "​x", "\x1fy\x85"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(strip_white("t")).collect()]
    assert got == [s.strip() for s in samples]


def test_decoding_is_strict_and_keeps_digits(spark):
    # Made-up messages: broken bytes, text after the object, and numbers in several forms.
    bad = [b'{"link":"\xff\xfe"}', b'{"link":"x"},0] junk', b'{"link":"x"}] junk', b'{"link":"x"} {}', b'{"link":"x"},1']
    good = {b'{"link":1.10}': "1.10", b'{"link": 1E5, "metin":"a: 5"}': "1E5", b'{"link":"a: 1.10","n":2}': "a: 1.10",
            b'{"link":-0.50}': "-0.50", b'{"link":[1,"b"]}': '[1,"b"]', b'{"link":"[1.0]","n":1.0}': "[1.0]", b'{"link":7}': "7"}
    df = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate([*bad, *good])], "i int, value binary")
    got = [r[0] for r in df.orderBy("i").select(decode_value("value")["link"]).collect()]
    assert got == [None] * len(bad) + list(good.values())


def test_utc_text_when_clocks_go_back(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        moments = ["2025-11-02 05:30:00", "2025-11-02 06:30:00", "2025-07-01 00:00:59", None]
        df = spark.createDataFrame([(i, m) for i, m in enumerate(moments)], "i int, m string")
        got = df.select("i", utc_text(F.to_timestamp(F.concat("m", F.lit("Z")))).alias("t")).orderBy("i").collect()
        assert [r.t for r in got] == moments
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_bytes_that_are_no_text_count_as_undecodable(spark):
    # Made-up messages: one object holds bytes that no text has.
    values = [b'{"link":"https://h/a/1"}', b'{"link":"\xff\xfe"}', b'{"metin":"x"}', b""]
    rows = spark.createDataFrame([(0, i, dt.datetime(2025, 1, 1), v) for i, v in enumerate(values)],
                                 "topic_partition int, msg_offset bigint, broker_ts timestamp, value binary")
    assert decode_quality(rows).select("n_messages", "n_empty", "n_undecodable", "n_missing_link").collect() == [(4, 1, 1, 1)]


def test_a_message_is_parsed_once(spark):
    plan = spark.createDataFrame([(b"{}",)], "value binary").select(decode_value("value").alias("d")).select("d.*")
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
