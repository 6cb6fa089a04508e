"""Parsing, the six session rules and grading, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sessionlake.functions.checks import SESSION_FLAGS
from sessionlake.functions.measures import approx_distinct_count
from sessionlake.functions.parsing import (
    parse_device,
    parse_totals,
    parse_totals_lenient,
    parse_visit_time,
    parse_visit_time_epoch,
    read_integer_text,
    utc_text,
)
from sessionlake.operators.sessions import (
    RAW_COLUMNS,
    SessionSchemaError,
    VALIDATION_COLUMNS,
    require_session_columns,
    validate_sessions,
)

SESSION_SCHEMA = ("fullVisitorId string, visitId string, visitNumber string, visitStartTime string, "
                  "device string, totals string")


def _device(browser, os_name, category):
    return json.dumps({"browser": browser, "operatingSystem": os_name, "deviceCategory": category})


def _totals(visits, hits, pageviews, bounces, transactions, revenue):
    return json.dumps({"visits": visits, "hits": hits, "pageviews": pageviews, "bounces": bounces,
                       "transactions": transactions, "transactionRevenue": revenue})


CLEAN_ROW = ("111111", "12345", "2", "20170801", _device("Chrome", "Windows", "desktop"),
             _totals(1, 3, 1, 0, 1, 1000))


def _grade(spark, rows, **options):
    df = spark.createDataFrame(rows, SESSION_SCHEMA)
    return validate_sessions(df, **options).collect()


def test_the_three_example_sessions_get_their_grades(spark):
    rows = [
        CLEAN_ROW,
        ("222222", "0", "1", "20170801", _device("Safari", "Mac", "mobile"), _totals(1, 3, 2, 0, 0, 0)),
        ("333333", "12346", "1", "20170801", _device("Firefox", "Linux", "desktop"), _totals(1, 3, 4, 1, 0, 0)),
    ]
    grades = {row.fullVisitorId: row.row_quality for row in _grade(spark, rows)}
    assert grades == {"111111": "CLEAN", "222222": "FAIL", "333333": "WARN"}


def test_validation_keeps_input_columns_and_adds_ten_in_order(spark):
    df = spark.createDataFrame([CLEAN_ROW], SESSION_SCHEMA).withColumn("extra", F.lit("kept"))
    validated = validate_sessions(df)
    assert validated.columns == df.columns + list(VALIDATION_COLUMNS)
    assert validated.first().extra == "kept"


# (column, value, flag, expected flag, expected grade): one column of the clean row changed.
EDGE_CASES = [
    ("fullVisitorId", None, "is_valid_fullVisitorId", False, "FAIL"),
    ("fullVisitorId", "12345", "is_valid_fullVisitorId", False, "FAIL"),
    ("fullVisitorId", "000001", "is_valid_fullVisitorId", True, "CLEAN"),
    ("fullVisitorId", "12345 ", "is_valid_fullVisitorId", True, "CLEAN"),
    ("visitId", "-3", "is_valid_visitId", False, "FAIL"),
    ("visitId", "0.9", "is_valid_visitId", False, "FAIL"),
    ("visitId", "1.5", "is_valid_visitId", True, "CLEAN"),
    ("visitId", " 17 ", "is_valid_visitId", True, "CLEAN"),
    ("visitId", "1709266097.0", "is_valid_visitId", True, "CLEAN"),
    ("visitId", "abc", "is_valid_visitId", None, "CLEAN"),
    ("visitId", "n/a", "is_valid_visitId", None, "CLEAN"),
    ("visitId", "1.7e9", "is_valid_visitId", None, "CLEAN"),
    ("visitId", "99999999999999999999", "is_valid_visitId", None, "CLEAN"),
    ("visitId", None, "is_valid_visitId", None, "CLEAN"),
    ("visitNumber", "0", "is_valid_visitNumber", False, "FAIL"),
    ("visitNumber", "3000000000", "is_valid_visitNumber", None, "CLEAN"),
    ("visitNumber", "2147483647", "is_valid_visitNumber", True, "CLEAN"),
    ("visitStartTime", "1704067200", "is_valid_timestamp", False, "FAIL"),
    ("visitStartTime", "2017-08-01", "is_valid_timestamp", False, "FAIL"),
    ("visitStartTime", "20170231", "is_valid_timestamp", False, "FAIL"),
    ("visitStartTime", "2017081", "is_valid_timestamp", False, "FAIL"),
    ("visitStartTime", None, "is_valid_timestamp", False, "FAIL"),
    ("totals", '{"transactions":1,"transactionRevenue":0}', "is_valid_transactions", False, "WARN"),
    ("totals", '{"transactions":1}', "is_valid_transactions", None, "CLEAN"),
    ("totals", '{"transactions":1,"transactionRevenue":3000000000}', "is_valid_transactions", None, "CLEAN"),
    ("totals", '{"transactions":1,"transactionRevenue":10.5}', "is_valid_transactions", None, "CLEAN"),
    ("totals", '{"bounces":1}', "is_valid_bounces", None, "CLEAN"),
    ("totals", '{"bounces":1,"pageviews":3}', "is_valid_bounces", False, "WARN"),
    ("totals", '{"bounces":"1","pageviews":"4"}', "is_valid_bounces", True, "CLEAN"),
    ("totals", '{"bounces":1,\t"pageviews":1}', "is_valid_bounces", True, "CLEAN"),
    ("totals", "not json", "is_valid_bounces", True, "CLEAN"),
    ("totals", '{"bounces":1,"pageviews":', "is_valid_bounces", True, "CLEAN"),
    ("totals", None, "is_valid_transactions", True, "CLEAN"),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_single_column_edge_cases(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        position = {name: i for i, name in enumerate(SESSION_SCHEMA_NAMES)}
        rows = []
        for column, value, _, _, _ in EDGE_CASES:
            row = list(CLEAN_ROW)
            row[position[column]] = value
            rows.append(tuple(row))
        results = _grade(spark, rows)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for (column, value, flag, expected_flag, expected_grade), row in zip(EDGE_CASES, results):
        assert row[flag] is expected_flag, (column, value, flag)
        assert row.row_quality == expected_grade, (column, value)


SESSION_SCHEMA_NAMES = [part.split()[0] for part in SESSION_SCHEMA.split(", ")]


def test_fail_wins_over_warn(spark):
    row = ("111111", "0", "2", "20170801", CLEAN_ROW[4], '{"bounces":1,"pageviews":5}')
    assert _grade(spark, [row])[0].row_quality == "FAIL"


def test_null_fails_grading_is_stricter(spark):
    rows = [
        ("111111", "n/a", "2", "20170801", CLEAN_ROW[4], CLEAN_ROW[5]),
        ("111111", "12345", "2", "20170801", CLEAN_ROW[4], '{"transactions":1}'),
        CLEAN_ROW,
    ]
    lenient = [row.row_quality for row in _grade(spark, rows)]
    strict = [row.row_quality for row in _grade(spark, rows, null_fails=True)]
    assert lenient == ["CLEAN", "CLEAN", "CLEAN"]
    assert strict == ["FAIL", "WARN", "CLEAN"]


def test_json_keys_are_case_sensitive_and_escapes_decoded(spark):
    # Made-up device texts: a capitalised key, an escaped quote, non-ASCII, trailing blanks, cut-off and
    # trailing text, an empty text.
    rows = [
        ("111111", "1", "1", "20170801", '{"Browser":"Chrome","deviceCategory":"desktop"}', CLEAN_ROW[5]),
        ("111111", "1", "1", "20170801", '{"browser":"Ch\\"rome ","deviceCategory":"désktop"}', CLEAN_ROW[5]),
        ("111111", "1", "1", "20170801", '{"browser":"Chr', CLEAN_ROW[5]),
        ("111111", "1", "1", "20170801", None, CLEAN_ROW[5]),
        ("111111", "1", "1", "20170801", '{"browser":"Opera"} trailing words', CLEAN_ROW[5]),
        ("111111", "1", "1", "20170801", "", CLEAN_ROW[5]),
        ("111111", "1", "1", "20170801", '{"browser":"Edge"}\t\n', CLEAN_ROW[5]),
    ]
    parsed = [row.device_parsed for row in _grade(spark, rows)]
    assert parsed[0].browser is None and parsed[0].deviceCategory == "desktop"
    assert parsed[1].browser == 'Ch"rome ' and parsed[1].deviceCategory == "désktop"
    assert parsed[2] is not None and parsed[2].browser is None
    assert parsed[3] is None
    assert parsed[4] is not None and parsed[4].browser is None
    assert parsed[5] is not None and parsed[5].browser is None
    assert parsed[6].browser == "Edge"


def test_results_do_not_depend_on_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = _grade(spark, [CLEAN_ROW])[0]
        micros = spark.createDataFrame([row]).select(F.unix_micros("visitStartTime_ts")).first()[0]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert micros == int(dt.datetime(2017, 8, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_integer_text_reader(spark):
    texts = ["12", " 12 ", "+7", "-0.9", ".5", "5.", "1e3", "", " ", "-", "9223372036854775807",
             "9223372036854775808", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    values = [row[0] for row in df.select(read_integer_text(F.col("t"), "long")).collect()]
    assert values == [12, 12, 7, 0, 0, 5, None, None, None, None, 9223372036854775807, None, None]


def test_lenient_totals_accept_quoted_integers_and_64_bit_revenue(spark):
    texts = ['{"visits":"4","hits":4,"pageviews":"4.0","bounces":" 1","transactions":"-2",'
             '"transactionRevenue":3000000000}', "not json", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_totals_lenient(F.col("t")).alias("p")).collect()
    first = rows[0].p
    assert (first.visits, first.hits, first.pageviews, first.bounces, first.transactions,
            first.transactionRevenue) == (4, 4, None, None, -2, 3000000000)
    assert rows[1].p is not None and rows[1].p.visits is None
    assert rows[2].p is None


def test_epoch_start_parsing(spark):
    texts = ["20240301", "1709266097", "170926609", "17092660970", "2024-03-01", "20240231", " 20240301", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    values = [row[0] for row in df.select(F.unix_seconds(parse_visit_time_epoch(F.col("t")))).collect()]
    assert values == [1709251200, 1709266097, 170926609, 17092660970, None, None, None, None]


def test_inputs_without_text_session_columns_are_refused(spark):
    raw = spark.createDataFrame([CLEAN_ROW], SESSION_SCHEMA)
    assert require_session_columns(raw) is raw
    with pytest.raises(SessionSchemaError, match="visitId is not text"):
        require_session_columns(raw.withColumn("visitId", F.col("visitId").cast("long")))
    with pytest.raises(SessionSchemaError, match="totals is missing"):
        require_session_columns(raw.drop("totals"))


def test_raw_columns_constant_matches_the_raw_table(spark, small_dir):
    assert list(RAW_COLUMNS) == spark.read.parquet(f"{small_dir}/raw_sessions.parquet").columns


def test_flag_order(spark):
    validated = validate_sessions(spark.createDataFrame([CLEAN_ROW], SESSION_SCHEMA))
    assert [c for c in validated.columns if c.startswith("is_valid_")] == list(SESSION_FLAGS)


@pytest.mark.parametrize("text", ['{"hits":4}}', '{"hits":4}{"a":1}', '{"hits":4},{"hits":5}', "{'hits':4}", '[{"hits":4}]', '{"hits":4} x', ""])
@pytest.mark.parametrize("parse", [parse_totals, parse_totals_lenient, parse_device])
def test_text_beside_one_json_object_gives_a_struct_of_nulls(spark, text, parse):
    row = spark.createDataFrame([(text,)], "t string").select(parse("t").alias("p")).first()
    assert row.p is not None and set(row.p) == {None}


def test_times_with_a_line_break_are_refused(spark):
    df = spark.createDataFrame([("20240301\n",), ("1709266097\n",)], "t string")
    assert df.select(parse_visit_time("t"), parse_visit_time_epoch("t")).distinct().collect() == [(None, None)]


def test_utc_text_of_a_time_that_the_session_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.timestamp_seconds(F.lit(1710037800))
        assert spark.range(1).select(utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")).first()[0] == "2024-03-10T02:30:00.000000Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_estimates_of_small_groups_stay_within_five_percent(spark):
    groups = spark.range(30_000).select((F.col("id") / 10).cast("int").alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("user"))
    counts = groups.groupBy("g").agg(approx_distinct_count("user").alias("n"))
    assert counts.where("n != 10").count() == 0
