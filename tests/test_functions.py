"""Test text, timestamp and JSON line handling against explicit cases and the standard library."""

import json
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from feedlens.functions import text, times
from feedlens.operators import dump_lines
from feedlens.operators.posts import check_post_length
from tests.support.frames import make_df, collect_rows


def evaluate(spark, expression, values, data_type="STRING"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in collect_rows(df.select(expression("value")))]


def assert_expression_results(spark, expression, cases, data_type="STRING"):
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, data_type), strict=True))
        == cases
    )


def test_tags_split_on_ascii_spaces_only(spark):
    cases = {
        "#a #a #A": ("#a", "#a", "#A"),
        "x#a (#b)": (),
        "#a, # #a#b": ("#a,", "#", "#a#b"),
        "#a\n#b": ("#a\n#b",),
        "hi\t#a hi\N{NO-BREAK SPACE}#b": (),
        "  #a  ": ("#a",),
        "": (),
        None: None,
    }
    assert_expression_results(spark, text.tags, cases)


def test_words_returns_non_tag_tokens(spark):
    assert_expression_results(
        spark, text.words, {" a  #b c#d @e\n": ("a", "c#d", "@e\n"), "#": ()}
    )


def test_tag_prefix_is_matched_literally(spark):
    assert_expression_results(
        spark, lambda column: text.tags(column, "$"), {"$a b$ $": ("$a", "$")}
    )


def test_decode_utf8_matches_python_on_malformed_bytes(spark):
    # Synthetic byte strings, most of them deliberately malformed.
    rng = random.Random(0)
    alphabet = b"a #\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe3\xed\xf0\xf4\x90\xff"
    values = [bytes(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(2000)]
    expected = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, text.decode_utf8, values, "BINARY") == expected


def test_base_tag(spark):
    cases = {
        "#Ｓpark!?\n": "#spark",
        "#e\N{COMBINING ACUTE ACCENT}": "#\N{LATIN SMALL LETTER E WITH ACUTE}",
        "#ΟΔΟΣ.": "#οδος",
        "#a_b_": "#a_b",
        "#a+": "#a+",
        "#a\N{NO-BREAK SPACE}": "#a",
        "##,": "#",
    }
    assert_expression_results(spark, text.base_tag, cases)


def test_post_length_counts_utf16_code_units(spark):
    cases = {
        None: (140, False),
        "": (140, False),
        " ": (139, True),
        "x" * 140: (0, True),
        "x" * 141: (-1, False),
        "😀" * 70: (0, True),
        "😀" * 71: (-2, False),
    }
    validated_df = check_post_length(
        make_df(spark, "text STRING", [(value,) for value in cases])
    )
    assert {row[0]: row[1:] for row in collect_rows(validated_df)} == cases


def test_parse_time_accepts_supported_formats(spark):
    expected_ts = datetime(2023, 12, 31, 23, 0, 7, tzinfo=UTC)
    cases = {
        "Mon Jan 01 00:00:07 +01:00 2024": expected_ts,
        "Mon Jan 01 00:00:07 +0100 2024": expected_ts,
        "Fri Dec 31 23:00:07 -00:00 2023": expected_ts,
        "Mon Jan 01 17:00:07 +1800 2024": expected_ts,
        "2023-12-31T23:00:07Z": expected_ts,
        "2023-12-31T19:30:07.25-03:30": expected_ts + timedelta(milliseconds=250),
        "2023-12-31T05:00:07.000001-18:00": expected_ts + timedelta(microseconds=1),
        "Thu Feb 29 00:00:00 +0000 2024": datetime(2024, 2, 29, tzinfo=UTC),
        "1582-10-10T00:00:00Z": datetime(1582, 10, 10, tzinfo=UTC),
    }
    assert_expression_results(spark, times.parse_time, cases)


def test_parse_time_returns_null_for_invalid_input(spark):
    values = [
        None,
        "",
        "1704067207",
        "Mon Jan 01 00:00:07 +0000",
        " Mon Jan 01 00:00:07 +0000 2024",
        "Mon Jan 01 00:00:07 +0000 2024\n",
        "mon Jan 01 00:00:07 +0000 2024",
        "Mon JAN 01 00:00:07 +0000 2024",
        "Xyz Jan 01 00:00:07 +0000 2024",
        "Mon Jan 1 00:00:07 +0000 2024",
        "Mon Jan 00 00:00:07 +0000 2024",
        "Wed Feb 29 00:00:07 +0000 2023",
        "Mon Jan 01 24:00:00 +0000 2024",
        "Mon Jan 01 00:00:60 +0000 2024",
        "Mon Jan 01 00:00:07 +1801 2024",
        "Mon Jan 01 00:00:07 Z 2024",
        "2024-01-01T00:00:07",
        "2024-01-01 00:00:07Z",
        "2024-13-01T00:00:07Z",
        "2024-01-01T00:00:07.Z",
        "2024-01-01T00:00:07.1234567Z",
        "2024-01-01T00:00:07+0100",
        "２024-01-01T00:00:07Z",
    ]
    assert_expression_results(spark, times.parse_time, dict.fromkeys(values))


def test_timestamp_formatting_ignores_session_time_zone(spark):
    # Every half hour for a year, covering both DST transitions in the session time zone.
    start_ts = datetime(2024, 1, 1, 0, 0, 7, 999999, tzinfo=UTC)
    timestamps = [start_ts + timedelta(minutes=30 * step) for step in range(366 * 48)]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC))
    stored_col = times.stored_time("ts")
    formatted_df = make_df(spark, "ts TIMESTAMP", [(ts,) for ts in timestamps]).select(
        "ts",
        stored_col,
        times.parse_time(stored_col),
        times.display_time("ts"),
        times.format_joined_time("ts"),
        times.parse_joined_month(times.format_joined_time("ts")),
        times.utc_date(times.period_start("ts", times.WEEK)),
    )
    ordinal_suffixes = {
        1: "st",
        2: "nd",
        3: "rd",
        21: "st",
        22: "nd",
        23: "rd",
        31: "st",
    }
    for ts, *actual in collect_rows(formatted_df):
        assert actual == [
            f"{ts:%a %b %d %H:%M:%S +00:00 %Y}",
            ts.replace(microsecond=0),
            f"{ts:%a %b %d %Y %H:%M:%S} GMT+0000 (UTC)",
            f"{ts:%B} {ts.day}{ordinal_suffixes.get(ts.day, 'th')} {ts:%Y, %-I:%M:%S %P}",
            f"{ts:%Y-%m}",
            ts.date() - timedelta(days=ts.weekday()),
        ]


def test_null_timestamp_displays_as_invalid_date(spark):
    assert_expression_results(
        spark, times.display_time, {None: "Invalid Date"}, "TIMESTAMP"
    )


def _reject_json_constant(name):
    raise ValueError(name)


def _parse_account_reference(line):
    if not line.strip(" \t\r\n"):
        return "blank", None, ()
    try:
        record = json.loads(line, parse_constant=_reject_json_constant)
    except ValueError:
        return "not_json", None, ()
    if isinstance(record, dict) and isinstance(record.get("username"), str):
        follow_lists = [record.get(field) for field in ("followers", "following")]
        follow_lists = [
            [] if usernames is None else usernames for usernames in follow_lists
        ]
        if all(isinstance(usernames, list) for usernames in follow_lists) and all(
            isinstance(value, str | None)
            for value in [record.get("name"), *follow_lists[0], *follow_lists[1]]
        ):
            return "loaded", record["username"], tuple(follow_lists[1])
    return "wrong_shape", None, ()


def test_line_validation_matches_strict_json_parser(spark):
    # Synthetic account lines, randomly corrupted.
    rng = random.Random(0)
    valid_lines = [
        r'{"username": "aé", "name": null, "following": ["b", null, "1"], "x": {"y": -1.5e3}}',
        r'{"username": 1, "username": "", "followers": [], "following": null, "x": [true, {}]}',
    ]
    fragments = [*"{}[]\",:' \t\\0.e-/", "null", "NaN", '"name":', '"a"', "[1]", "\xa0"]
    lines = ["", " \t\r"]
    for _ in range(4000):
        line = rng.choice(valid_lines)
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(line) + 1)
            insertion = rng.choice(["", *fragments])
            num_deleted = rng.choice([0, 0, 1, 4, 99])
            line = line[:offset] + insertion + line[offset + num_deleted :]
        lines.append(line)
    validated_df = dump_lines.validate_account_lines(
        make_df(spark, "account_lines", enumerate(lines))
    )
    results = collect_rows(
        validated_df.select("line", "outcome", "username", "following")
    )
    assert {row[1] for row in results} == {"blank", "not_json", "wrong_shape", "loaded"}
    for line, *actual in results:
        assert tuple(actual) == _parse_account_reference(line), line


def test_unpaired_surrogates_become_replacement_characters(spark):
    # Synthetic texts truncated within a surrogate pair, mixed with similar-looking valid escapes.
    cases = {
        r"a\ud83d": "a\ufffd",
        r"\uDE00\ud83d\ud83d\ude00": "\ufffd\ufffd😀",
        r"\\ud83d \\\ud83d": "\\ud83d \\\ufffd",
        r"\u00e9\n" * 50_000 + r"\ud83d": "é\n" * 50_000 + "\ufffd",
    }
    lines_df = make_df(
        spark, "post_lines", enumerate(f'{{"text": "{text}"}}' for text in cases)
    )
    texts = collect_rows(
        dump_lines.validate_post_lines(lines_df).orderBy("line_no").select("text")
    )
    assert texts == [(text,) for text in cases.values()]


def test_preserves_unknown_fields(spark):
    lines = [
        '{"text": "a", "Text": 1, "photo": {"ratio": 1.5}, "gone": null}',
        '{"text": "a"}',
    ]
    validated_df = dump_lines.validate_post_lines(
        make_df(spark, "post_lines", enumerate(lines))
    )
    (extra_json,), (missing_extra,) = collect_rows(
        validated_df.orderBy("line_no").select(F.col("extra"))
    )
    assert json.loads(extra_json) == {"Text": 1, "photo": {"ratio": 1.5}, "gone": None}
    assert missing_extra is None
