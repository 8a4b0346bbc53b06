"""Column expressions: text cleaning, ISO times, SLA search, URLs, event ids."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vulnscope.functions.events import event_id
from vulnscope.functions.sla import sla_deadline
from vulnscope.functions.text import clean_text, first_clean, with_parsed_json
from vulnscope.functions.times import instant_to_local, parse_iso_local
from vulnscope.functions.urls import issue_url, template_parts

D = dt.datetime


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first().y


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-01T21:30:00Z", D(2024, 3, 2, 0, 30)),
        ("2024-03-01T21:30:00", D(2024, 3, 2, 0, 30)),
        ("2024-03-01 21:30:00", D(2024, 3, 2, 0, 30)),
        ("2024-03-01T21:30:00+05:00", D(2024, 3, 1, 19, 30)),
        ("2024-03-01T21:30Z", D(2024, 3, 2, 0, 30)),
        ("2024-03-01T21:30:00.123456-05:00", D(2024, 3, 2, 5, 30, 0, 123456)),
        ("2024-03-01", D(2024, 3, 1, 3, 0)),
        (" 2024-03-01T21:30:00+0500 ", D(2024, 3, 1, 19, 30)),
        ("now", None), ("n/a", None), ("31/12/2025", None), ("2026-02-30T10:00:00Z", None), ("", None),
    ],
)
def test_iso_times_to_local(spark, text, expected):
    assert one(spark, parse_iso_local(F.col("x")), text) == expected


def test_instant_to_local_ignores_session_zone(spark):
    df = spark.createDataFrame([(D(2026, 3, 2, 23, 19, 48, tzinfo=dt.timezone.utc),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(instant_to_local(F.col("t")).alias("y")).first().y
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == D(2026, 3, 3, 2, 19, 48)


def test_clean_text_strips_unicode_space(spark):
    # Made-up padded values: non-breaking space, tab, newline, file separator.
    assert one(spark, clean_text(F.col("x")), " \tHIGH\n\x1c") == "HIGH"
    assert one(spark, clean_text(F.col("x")), " 　 ") is None


@pytest.mark.parametrize(
    "body, expected",
    [
        ('{"id": "", "uuid": "u"}', "u"),
        ('{"id": " ", "uuid": "u"}', None),
        ('{"id": 0}', "0"),
    ],
)
def test_first_alias(spark, body, expected):
    v = F.try_parse_json(F.col("x"))
    assert one(spark, first_clean(v, ["id", "uuid"]), body) == expected


@pytest.mark.parametrize(
    "body, expected",
    [
        ('{"sla": {"value": "2024-06-01", "deadline": {"date": "2024-05-02"}}}', D(2024, 5, 2, 3)),
        ('{"sla": {"deadline": "soon", "dueAt": "2024-05-03"}}', D(2024, 5, 3, 3)),
        ('{"sla": {"value": {"value": {"value": "2024-05-04"}}}}', D(2024, 5, 4, 3)),
        ('{"sla": {"value": {"value": {"value": {"value": "2024-05-04"}}}}}', None),
        ('{"sla": ["2024-01-01"], "deadline": "2024-02-02"}', D(2024, 2, 2, 3)),
        ('{"dueDate": "2025-10-28T17:25:30+03:00"}', D(2025, 10, 28, 17, 25, 30)),
        ('{"x": 1}', None),
    ],
)
def test_sla_deadline_search(spark, body, expected):
    assert one(spark, sla_deadline(F.try_parse_json(F.col("x"))), body) == expected


def test_template_validation():
    assert template_parts("https://s/{issue_id}/x") == ["https://s/", None, "/x"]
    assert template_parts("a{{b}}{issue_id}") == ["a{", "b}", None]
    assert template_parts("bad{") is None
    assert template_parts("{other}") is None
    assert template_parts("") is None
    assert template_parts(None) is None


@pytest.mark.parametrize(
    "body, template, expected",
    [
        ('{"url": " ", "id": "a"}', "https://s/{issue_id}", None),
        ('{"id": "a"}', "https://s/{issue_id}", "https://s/a"),
        ('{"id": "a"}', "bad{", None),
        ('{"webUrl": " https://x/1 ", "url": "", "id": "a"}', None, "https://x/1"),
    ],
)
def test_issue_url(spark, body, template, expected):
    v = F.try_parse_json(F.col("x"))
    assert one(spark, issue_url(v, first_clean(v, ["id"]), template), body) == expected


def test_event_id_hash(spark):
    df = spark.createDataFrame([("i1", D(2024, 3, 2, 0, 30), None, "new_issue")], "i string, t timestamp_ntz, p string, n string")
    got = df.select(event_id(F.col("i"), F.col("t"), F.col("p"), F.col("n")).alias("e")).first().e
    assert got == "443570aefe4dd5a4f005059c922423cbb2a12e5b460b007b7f255310702f4244"


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Europe/Moscow"])
def test_event_id_ignores_session_zone(spark, zone):
    # 02:08 on 2026-03-08 does not exist in Los Angeles (clocks jump to 03:00).
    import hashlib

    text = "i1|2026-03-08T02:08:25.631028||confirmed"
    want = hashlib.sha256(text.encode()).hexdigest()
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame(
            [("i1", D(2026, 3, 8, 2, 8, 25, 631028), None, "confirmed")], "i string, t timestamp_ntz, p string, n string"
        )
        got = df.select(event_id(F.col("i"), F.col("t"), F.col("p"), F.col("n")).alias("e")).first().e
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == want


def test_each_alias_is_read_once(spark):
    url = issue_url(F.col("v"), F.lit("i-1"), None)
    items = with_parsed_json(spark.createDataFrame([('{"link": "https://scanner.example/i-1"}',)], "body string"))
    df = items.select(url.alias("url"))
    assert df.first().url == "https://scanner.example/i-1"
    assert df._jdf.queryExecution().optimizedPlan().toString().count("$.webUrl") == 1
