"""Tests for column expressions on hand-picked values. The malformed strings and tax IDs are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldera.functions.accounts import account_ancestry, parent_account
from saldera.functions.delimited import (
    field_count,
    first_field,
    leaves_quote_open,
    split_fields,
)
from saldera.functions.money import convert_currency, round_to_grosz
from saldera.functions.parsing import (
    DateOrder,
    format_decimal,
    parse_decimal,
    parse_timestamp,
    strip_punctuation,
)
from saldera.functions.tax_ids import normalize_tax_id, tax_id_status
from saldera.functions.text import trigrams, words
from saldera.schemas import AMOUNT, RATE, TOTAL
from saldera.session import overriding, create_small_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper asserting that an expression maps each string to its expected value, with ANSI mode on and off."""

    def assert_expression_results(expression, expected):
        input_df = create_small_dataframe(
            spark, [(text,) for text in expected], "text string"
        )
        assert (
            dict(input_df.select("text", expression(F.col("text"))).collect())
            == expected
        )

    with overriding(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression_results


def test_parses_dates_as_day_first_by_default(check):
    check(
        parse_timestamp,
        {
            "02.01.2024": datetime(2024, 1, 2),
            " 7.3.2025 9:40 ": datetime(2025, 3, 7, 9, 40),
            "07/03/2025 09:40:05": datetime(2025, 3, 7, 9, 40, 5),
            "2025-03-07 9:40": datetime(2025, 3, 7, 9, 40),
            "29.02.2024": datetime(2024, 2, 29),
            "31.03.2024 02:30": datetime(2024, 3, 31, 2, 30),
        },
    )


def test_invalid_dates_parse_to_null(check):
    out_of_range = [
        "31.02.2024",
        "29.02.2023",
        "13.13.2024",
        "00.01.2024",
        "01.01.0000",
        "01.01.2024 24:00",
    ]
    malformed = [
        "1.1.24",
        "1.1/2024",
        "2024",
        "2024-1-1",
        "2024-01-01T10:00",
        "1.1.2024 9:5",
        "01.01.2024\n",
        "",
        None,
    ]
    check(
        parse_timestamp,
        dict.fromkeys([*out_of_range, *malformed, "01.01.2024 10:00:60"]),
    )


def test_month_first_falls_back_to_day_first_for_all_day_month_pairs(check):
    def get_expected_date(first, second):
        for month, day in ((first, second), (second, first)):
            try:
                return datetime(2024, month, day)
            except ValueError:
                continue
        return None

    expected = {
        f"{first:02d}.{second:02d}.2024": get_expected_date(first, second)
        for first in range(33)
        for second in range(33)
    }
    expected |= {
        "2/1/2024 8:05": datetime(2024, 2, 1, 8, 5),
        "2024-01-02": datetime(2024, 1, 2),
    }
    check(lambda text: parse_timestamp(text, DateOrder.MONTH_FIRST), expected)


def test_parses_decimal_comma_and_dot_thousands_separator(check):
    valid_inputs = {
        "1.234,56": "1234.56",
        "1234.56": "123456",
        " -174,8 ": "-174.8",
        "+15": "15",
        "1e3": "1000",
        ",5": "0.5",
        "0,00005": "0.0001",
        "-0,00005": "-0.0001",
        "1e-9999": "0",
        "0e99": "0",
        "99999999999999,9999": "99999999999999.9999",
    }
    invalid_inputs = [
        "1 234,56",
        "12d",
        "NaN",
        "inf",
        "1,2,3",
        "-",
        "1e",
        "1e15",
        "99999999999999,99995",
        "١٢",
        "",
        None,
    ]
    expected = {
        text: Decimal(value) for text, value in valid_inputs.items()
    } | dict.fromkeys(invalid_inputs)
    check(lambda text: parse_decimal(text, AMOUNT), expected)


def test_formats_decimals_without_trailing_zeros(check):
    expected = {
        "1520.00": "1520",
        "-0.50": "-0,5",
        "0": "0",
        "10.01": "10,01",
        "0.000001": "0,000001",
        None: None,
    }
    check(lambda text: format_decimal(text.cast(RATE)), expected)


def test_rounds_half_away_from_zero_without_double_rounding(check):
    check(
        lambda text: round_to_grosz(text.cast(TOTAL)),
        {"0.005": Decimal("0.01"), "-0.025": Decimal("-0.03")},
    )
    rate = F.lit(Decimal("49.999999")).cast(RATE)
    check(
        lambda text: round_to_grosz(convert_currency(text.cast(TOTAL), rate)),
        {"0.0001": 0, "-0.0001": 0, "-2.5": Decimal(-125)},
    )


def test_strips_only_punctuation_from_tax_ids(check):
    check(
        strip_punctuation,
        {"123-456-32-18": "1234563218", "CHE-112.345": "CHE112345", "ŁÓ_ 1!": "ŁÓ_ 1"},
    )


def test_tax_ids_are_classified(check):
    check(
        lambda text: tax_id_status(normalize_tax_id(text)),
        {
            "pl 123 456 32 18": "valid",
            "1234563219": "bad_check_digit",
            "DE123456789": "foreign",
            "123456321": "malformed",
            " ": "blank",
        },
    )


def test_sub_accounts_resolve_to_their_parents(check):
    unchanged_accounts = {
        account: account for account in ("401", "222-1", "222-0-7", "210-", "", "US")
    }
    sub_account_parents = {
        "210-DOSTAWCA-001": "210",
        "220-ZUS": "220",
        "-US": "",
        "999-FOO-1": None,
        "200-klient-1": None,
    }
    check(parent_account, unchanged_accounts | sub_account_parents)
    check(
        account_ancestry,
        {
            "210-DOSTAWCA-7": ["210", "210-DOSTAWCA", "210-DOSTAWCA-7"],
            "210-": ["210", "210-"],
        },
    )


def test_quoted_fields_preserve_delimiters_and_line_breaks(check):
    check(
        lambda text: field_count(text, ";"),
        {"a;;": 3, '"a;b";"c"";d"': 2, 'ż"b;c\\;d': 3, "a": 1},
    )
    check(
        lambda text: first_field(text, ";"),
        {"a;b": "a", '"a;""b""";c': 'a;"b"', ";b": ""},
    )
    check(
        lambda text: split_fields(text, ";"),
        {
            'a;"b\nc";;""': ["a", "b\nc", "", ""],
            '5" disk;"ACME" SA;"open;"x;y"': ['5" disk', '"ACME" SA', '"open', "x;y"],
            '"\uffff;""";\uffff;': ['\uffff;"', "\uffff", ""],
        },
    )
    check(
        lambda text: leaves_quote_open(text, ";"),
        {'a;"b;""': True, '"': True, '"a";5" disk': False, "a": False},
    )


def test_long_fields_are_not_truncated(spark):
    text = F.concat(F.lit('a;"'), F.repeat(F.lit('x"";\n'), 200_000), F.lit('";b'))
    expressions = (
        field_count(text, ";"),
        F.length(split_fields(text, ";")[1]),
        leaves_quote_open(text, ";"),
    )
    assert tuple(
        spark.range(1).select(*expressions).toDF("fields", "length", "open").first()
    ) == (3, 800_000, False)


def test_text_is_split_into_words_and_trigrams(check):
    check(words, {"za F/1,F/2;\nF/1": ["za", "F/1", "F/2"], " ": []})
    check(
        trigrams,
        {
            "aaaab": ["aaa", "aab"],
            "ab": [],
            "a\U00020000bc": ["a\U00020000b", "\U00020000bc"],
        },
    )
