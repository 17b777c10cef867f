from datetime import datetime, timedelta
from decimal import Decimal, localcontext

import pytest
from pyspark.sql.functions import array, lit, transform

from tests.rows import parse_utc, day, values
from tradelake.functions import names, tiers, utc
from tradelake.functions.money import AMOUNT, exact_product
from tradelake.functions.quotes import number, numbers


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on a single-row DataFrame with the given columns."""

    def evaluate_expression(expression, **columns):
        df = spark.range(1).withColumns(
            {name: lit(value) for name, value in columns.items()}
        )
        return values(df.select(expression.alias("result")), "result")[0]

    return evaluate_expression


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "Pacific/Honolulu"])
def test_days_and_weeks_use_utc_regardless_of_session_timezone(
    evaluate, settings, zone
):
    settings({"spark.sql.session.timeZone": zone})
    sunday_night = parse_utc("2024-01-07 23:30")
    monday_morning = parse_utc("2024-01-08 00:00")
    assert evaluate(utc.utc_day(), timestamp=sunday_night) == day("2024-01-07")
    assert evaluate(utc.week_start(utc.utc_day()), timestamp=sunday_night) == day(
        "2024-01-01"
    )
    assert evaluate(utc.week_start(utc.utc_day()), timestamp=monday_morning) == day(
        "2024-01-08"
    )
    assert evaluate(utc.instant(datetime(2024, 1, 8))) == monday_morning


@pytest.mark.parametrize(
    ("moment", "width", "start"),
    [
        ("2026-03-08 23:59:59.999", utc.WEEK, "2026-03-02"),
        ("2026-03-09", utc.WEEK, "2026-03-09"),
        ("2026-03-08 05:34:59.999", 5 * utc.MINUTE, "2026-03-08 05:30"),
        ("1969-12-31 23:59:59", utc.DAY, "1969-12-31"),
    ],
)
def test_bucket_start_is_inclusive(evaluate, moment, width, start):
    assert evaluate(utc.bucket_start("t", width), t=parse_utc(moment)) == parse_utc(
        start
    )


def test_bucket_start_rejects_zero_width(spark):
    with pytest.raises(ValueError, match="millisecond"):
        utc.bucket_start("t", timedelta(0))


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("0.0000000001", "0.0000000001"),
        ("9999999999.9999999999", "0.1234567891"),
        ("-1.0000000003", "50000000.0000000007"),
    ],
)
def test_exact_product_preserves_twenty_decimal_places(evaluate, left, right):
    with localcontext(prec=50):
        expected = Decimal(left) * Decimal(right)
    assert (
        evaluate(exact_product(lit(left).cast(AMOUNT), lit(right).cast(AMOUNT)))
        == expected
    )


def test_pnl_bucket_boundaries(evaluate):
    amounts = lit([1000.01, 1000, 100, 0, -0.01, -100, -1000, None])
    assert evaluate(transform(amounts, tiers.pnl_bucket)) == [
        "Big winner   (>$1k)",
        "Winner       ($100–$1k)",
        "Small winner  ($0–$100)",
        "Breakeven",
        "Small loser   ($0–-$100)",
        "Loser        (-$100–-$1k)",
        "Big loser    (<-$1k)",
        "Big loser    (<-$1k)",
    ]


def test_pnl_cohort_and_volume_tier_boundaries(evaluate):
    pnl_cohorts = evaluate(
        transform(lit([-10001, -10000, -1000, 0, 1000, 10000, None]), tiers.pnl_cohort)
    )
    assert pnl_cohorts == [
        "< -10k",
        "-10k to -1k",
        "-1k to 0",
        "0 to 1k",
        "1k to 10k",
        ">= 10k",
        ">= 10k",
    ]
    volume_tiers = evaluate(transform(lit([49, 50, 89, 90, 98, 99]), tiers.volume_tier))
    assert volume_tiers == [
        "Low (<50%)",
        "Mid (50–90%)",
        "Mid (50–90%)",
        "Top 10%",
        "Top 10%",
        "Top 1%",
    ]


@pytest.mark.parametrize(
    ("file_name", "expected"),
    [
        ("12_3400.parquet", [12, 3400]),
        ("latest.parquet", [None, None]),
        (f"1_{'9' * 30}.parquet", [1, None]),
    ],
)
def test_parses_snapshot_file_names(evaluate, file_name, expected):
    assert (
        evaluate(
            array(names.snapshot_block(), names.snapshot_millis()), file_name=file_name
        )
        == expected
    )


@pytest.mark.parametrize(
    ("dex", "file_name", "expected"),
    [
        ("core", "AAA%2FQUSA.parquet", ["AAA%2FQUSA", "AAA/QUSA"]),
        ("east", "b月+.parquet", ["b月+", "east:b月+"]),
        ("core", "x.parquet.parquet", ["x.parquet", "x.parquet"]),
    ],
)
def test_parses_order_book_file_names(evaluate, dex, file_name, expected):
    assert (
        evaluate(
            array(names.book_coin(), names.book_market()), dex=dex, file_name=file_name
        )
        == expected
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["1.50", "", "1.2.3", None, ".5"], [1.5, None, None, None, 0.5]),
        (
            ["-2", "1e3", " 4 ", "NaN", "Infinity", "1f", "0x1p3"],
            [-2.0, 1000.0, 4.0, None, None, None, None],
        ),
    ],
)
def test_parses_only_decimal_strings_as_numbers(evaluate, texts, expected):
    assert evaluate(numbers("texts"), texts=texts) == expected
    assert evaluate(transform("texts", number), texts=texts) == expected
