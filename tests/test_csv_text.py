"""Test the CSV parsers against Python references on all short strings over small alphabets."""

import math
from datetime import datetime
from itertools import product

from pyspark.sql import functions as F

from holdfast.functions import csv_text
from holdfast.sources.tables import create_local_table

# State machine for a strict CSV parser. Any transition not listed is a parse error.
STATE_TRANSITIONS = {
    "start": {"a": "plain", '"': "quoted", ",": "start"},
    "plain": {"a": "plain", ",": "start"},
    "quoted": {"a": "quoted", ",": "quoted", '"': "closed"},
    "closed": {'"': "quoted", ",": "start"},
}


def reference_split_fields(line):
    state, fields = "start", [""]
    for char in line:
        prev_state = state
        state = STATE_TRANSITIONS[state].get(char)
        if state is None:
            return None
        if state == "start":
            fields.append("")
        elif char != '"' or prev_state == "closed":
            fields[-1] += char
    return None if state == "quoted" else fields


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def parse_with_spark(spark, texts, parse):
    df = create_local_table(
        spark, "text string", [(text,) for text in texts]
    ).repartition(4)
    return dict(df.select("text", parse(F.col("text"))).collect())


def parse_or_none(parse, text):
    try:
        return parse(text)
    except ValueError:
        return None


def test_split_fields_matches_strict_csv_parser(spark):
    lines = [
        *generate_all_strings('a,"\n', 7),
        '"' + 'a""' * 50_000 + '",a',
        '"a",' * 50_000,
    ]
    actual = parse_with_spark(
        spark,
        lines,
        lambda line: F.transform(csv_text.split_fields(line), csv_text.unquote),
    )
    assert actual == {line: reference_split_fields(line) for line in lines}


def test_parse_amount_accepts_only_finite_decimals(spark):
    texts = generate_all_strings("9.e-+d", 5)
    numbers = {text: parse_or_none(float, text) for text in texts}
    expected = {
        text: None if x is None or math.isinf(x) else x for text, x in numbers.items()
    }
    assert parse_with_spark(spark, texts, csv_text.parse_amount) == expected


def test_parse_timestamp_accepts_only_valid_datetimes(spark):
    years = ["0000", "1900", "2000", "2023", "9999"]
    months = ["00", "02", "04", "12", "13"]
    times = ["", " 00:00:00", "T23:59:59", " 25:00:00", " 10:60:00", "T10:00:60"]
    texts = [
        f"{year}-{month}-{day}{time}"
        for year, month, day, time in product(
            years, months, ["00", "28", "29", "31", "32"], times
        )
    ]
    expected = {text: parse_or_none(datetime.fromisoformat, text) for text in texts}
    assert parse_with_spark(spark, texts, csv_text.parse_timestamp) == expected
