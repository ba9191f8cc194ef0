"""Fuzz the line parsers against pure-Python reference parsers, using randomly corrupted synthetic lines."""

import random
import re
from datetime import datetime

from habitlens.runtime import create_small_df
from habitlens.sources.logs import parse_log_lines
from habitlens.sources.ratings import parse_rating_lines
from habitlens.sources.subscribers import parse_subscriber_lines
from habitlens.sources.transactions import parse_basket_lines

N_LINES = 6000


def generate_corrupted_lines(make_line, alphabet):
    """Yield (line_no, line) pairs, numbered from 2, with up to two characters inserted, replaced or removed."""
    rng = random.Random(0)
    for line_no in range(2, N_LINES + 2):
        line = make_line(rng)
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(line))
            line = (
                line[:position]
                + rng.choice(["", *alphabet])
                + line[position + rng.randint(0, 1) :]
            )
        yield line_no, line


def assert_parser_matches_reference(parsed_df, lines, reference_parser):
    expected = {
        line_no: fields for line_no, line in lines if (fields := reference_parser(line))
    }
    assert 0.2 < len(expected) / N_LINES < 0.9
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def is_unsigned_integer(text):
    return text.isascii() and text.isdigit() and len(text) <= 18


def is_decimal(text):
    integer_part, point, fraction = text.removeprefix("-").partition(".")
    return (
        is_unsigned_integer(integer_part)
        and len(integer_part) <= 9
        and (not point or (fraction.isascii() and fraction.isdigit()))
    )


def test_rating_parser_matches_reference(spark):
    def make_line(rng):
        user, movie, timestamp = (rng.choice(["7", "0042", "9" * 18]) for _ in range(3))
        return "\t".join(
            [user, movie, rng.choice(["4", "-0.125", "123456789.1"]), timestamp, "x"][
                : rng.randint(3, 5)
            ]
        )

    def parse_line(line):
        user, movie, rating, timestamp = [*line.split("\t"), "", "", ""][:4]
        if (
            is_unsigned_integer(user)
            and is_unsigned_integer(movie)
            and is_decimal(rating)
        ):
            return (
                int(user),
                int(movie),
                float(rating),
                int(timestamp) if is_unsigned_integer(timestamp) else None,
            )

    lines = list(generate_corrupted_lines(make_line, '\t\t 09.-+e"٣\x00\x85\u2028'))
    assert_parser_matches_reference(
        parse_rating_lines(
            create_small_df(spark, lines, "line_no long, raw_line string")
        ).valid,
        lines,
        parse_line,
    )


def test_subscriber_parser_matches_reference(spark):
    def make_line(rng):
        texts = rng.choices(['"no"', "yes", '""', "", '"a, b"'], k=6)
        return ",".join(
            [
                rng.choice(['"12"', "012"]),
                *texts[:5],
                *rng.choices(["1", '"2"', "-3.5"], k=14),
                texts[5],
            ]
        )

    def parse_line(line):
        fields, is_quoted = [""], False
        for character in line:
            is_quoted ^= character == '"'
            fields[-1:] = (
                [fields[-1], ""]
                if character == "," and not is_quoted
                else [fields[-1] + character]
            )
        fields = [
            field[1:-1] if len(field) > 1 and field[0] == field[-1] == '"' else field
            for field in fields
        ]
        if (
            len(fields) == 21
            and '"' not in "".join(fields)
            and is_unsigned_integer(fields[0])
        ):
            if all(map(is_decimal, fields[6:20])):
                return (
                    int(fields[0]),
                    fields[1],
                    *fields[3:6],
                    *map(float, fields[6:20]),
                    fields[20],
                )

    lines = list(generate_corrupted_lines(make_line, '"",, 1.;\\é\u2028'))
    parsed = parse_subscriber_lines(
        create_small_df(spark, lines, "line_no long, raw_line string")
    )
    assert_parser_matches_reference(
        parsed.valid.drop("account_length"), lines, parse_line
    )


def test_log_parser_matches_reference(spark):
    am = "上午".encode("big5")
    pm = "下午".encode("big5")

    def make_line(rng):
        month, day, hour = (
            str(rng.randint(1, max_value)).zfill(rng.randint(1, 2))
            for max_value in (12, 31, 24)
        )
        date_prefix = f"{rng.choice([1900, 2000, 2023, 2024])}/{month}/{day} {rng.choice([am, pm]).decode('latin-1')}"
        return f"{date_prefix} {hour}:{rng.randint(0, 60):02d}:{rng.randint(0, 60):02d},outlet,a note,2,k412"

    def parse_line(line):
        timestamp, _, _, _, item = [*line.split(b","), *[b""] * 4][:5]
        match = re.fullmatch(
            rb"(\d{4})/(\d\d?)/(\d\d?) (?:%b|%b) (\d\d?):(\d\d):(\d\d)" % (am, pm),
            timestamp,
        )
        if match and item and all(33 <= byte <= 126 for byte in item):
            year, month, day, hour, minute, second = map(int, match.groups())
            hour = hour % 12 + 12 * (pm in timestamp) if 1 <= hour <= 12 else hour
            try:
                return datetime(year, month, day, hour, minute, second), item.decode()
            except ValueError:
                return None

    lines = [
        (line_no, line.encode("latin-1"))
        for line_no, line in generate_corrupted_lines(
            make_line, '00123,, /:"\x00\x7f\x85\xa4'
        )
    ]
    assert_parser_matches_reference(
        parse_log_lines(
            create_small_df(spark, lines, "line_no long, raw_line binary")
        ).valid,
        lines,
        parse_line,
    )


def test_basket_parser_matches_reference(spark):
    lines = list(
        generate_corrupted_lines(
            lambda rng: " ".join(rng.choices(["a", "A", "01", "1", ""], k=4)),
            " \t\xa0\u3000Ａ😀",
        )
    )
    parsed_df = parse_basket_lines(
        create_small_df(spark, lines, "line_no long, raw_line string")
    )
    assert dict(parsed_df.collect()) == {
        line_no: sorted(set(line.split(" ")) - {""}) for line_no, line in lines
    }
