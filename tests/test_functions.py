"""Test edge cases of the column expressions. Email addresses and phone numbers are synthetic."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F

from spokehouse.functions import casts, formats, geo, masks, text
from spokehouse.functions.arithmetic import percent, safe_divide
from spokehouse.functions.times import to_hour_index
from tests.support import evaluate_expression, make_df


def check(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def test_to_number_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    valid = {
        " 1.005 ": "1.01",
        "-1.005": "-1.01",
        "+8": "8.00",
        ".5": "0.50",
        "5.": "5.00",
        "1.2e2": "120.00",
    }
    rounds_to_zero = {"-0.004": "0.00", "0e50": "0.00", "1e-999999999": "0.00"}
    invalid = dict.fromkeys(
        [
            "999.995",
            "1e999999999",
            "NaN",
            "Infinity",
            "12,5",
            "85%",
            "1d",
            "\t1",
            "１",
            ".",
            "",
            None,
        ]
    )
    check(
        spark,
        casts.to_number(F.col("text"), 5, 2).cast("string"),
        valid | rounds_to_zero | invalid,
    )


def test_to_date_accepts_three_formats(spark):
    valid = dict.fromkeys(
        ["2024-02-29", " 02/29/2024 ", "29-Feb-2024", "29-FEB-2024", "29-feb-2024"],
        date(2024, 2, 29),
    )
    nonexistent = [
        "2023-02-29",
        "02/30/2024",
        "31-Apr-2024",
        "01-Foo-2024",
        "0000-01-01",
    ]
    malformed = [
        "2024",
        "2024-1-5",
        "2024-01-05 approx",
        "2024-01-05T00:00",
        "29-February-2024",
        "",
        None,
    ]
    check(
        spark,
        casts.to_date(F.col("text")),
        valid | dict.fromkeys(nonexistent + malformed),
    )


def test_to_time_parses_wall_clock_time(spark):
    variants = ["2024-09-08 00:30", "2024-09-08T00:30Z", "2024-09-08 00:30:00-03:30"]
    valid = dict.fromkeys(variants, datetime(2024, 9, 8, 0, 30))
    valid |= {
        "2024-09-08": datetime(2024, 9, 8),
        "2024-09-08 01:02:03.9999999": datetime(2024, 9, 8, 1, 2, 3, 999999),
    }
    invalid = [
        "2024-09-08 24:00",
        "2024-09-08 23:59:60",
        "2024-09-31 10:00",
        "2024-09-08Z",
        "2024-09-08 10",
        "10:00",
        None,
    ]
    check(spark, casts.to_time(F.col("text")), valid | dict.fromkeys(invalid))


def test_hour_index_counts_wall_clock_hours_across_epoch_and_dst(spark):
    times = [
        "1969-12-31 23:59:59.5",
        "1970-01-01 00:00",
        "2024-09-07 23:59",
        "2024-09-08 01:00",
    ]
    hours = evaluate_expression(
        spark, to_hour_index(casts.to_time(F.col("text"))), times
    )
    assert [hours[times[1]] - hours[times[0]], hours[times[3]] - hours[times[2]]] == [
        1,
        2,
    ]


def test_text_normalization(spark):
    text_col = F.col("text")
    check(
        spark,
        text.title_case(text_col),
        {" mary-JANE  o'neil ": "Mary-jane  O'neil", "éa\xa0B\tC": "Éa\xa0b\tc"},
    )
    check(
        spark,
        text.title_case(text_col),
        {"ßa ǆon ﬁona ნინო": "SSa Ǆon FIona Ნინო", "": "", None: None},
    )
    check(
        spark,
        text.yes_or_no(text_col),
        {" y": True, "True": True, "1": True, "no": False, "": False, None: None},
    )
    check(spark, text.is_not_blank(text_col), {"\t": True, "  ": False, None: False})


@pytest.mark.parametrize(
    ("check_format", "passing", "failing"),
    [
        (
            formats.is_email,
            ["a.b+c@x-y.example", "\t\xa0A@B.EXAMPLE\n"],
            ["a@b.c", "a b@c.example", "é@c.example", "@."],
        ),
        (
            formats.is_phone,
            ["555-010-0001", "1 555 010 0001"],
            ["2 555 010 0001", "555-010-0001 ext 2", "５５５0100001"],
        ),
        (
            formats.is_position,
            ["0,0", " -90°, 1.8e2°"],
            ["90.0001,0", "0,181", "1,2,3", "1,2,", "1", "NaN,0", "1e999,0"],
        ),
        (
            formats.is_percentage,
            ["0", "85%", "\t100", "1e2x", "-0"],
            ["100.004", "1000", "-1", "NaN", "%85"],
        ),
    ],
)
def test_format_checks(spark, check_format, passing, failing):
    check(
        spark,
        check_format("text"),
        dict.fromkeys(passing, True) | dict.fromkeys([*failing, "", None], False),
    )


def test_haversine_distance(spark):
    origin = geo.Point(F.lit(0.0), F.lit(0.0))
    valid = {
        "0,0": 0,
        "0,1": 111_195,
        "0,180": 20_015_087,
        "1° N, 0° E": 111_195,
        "0,361": 111_195,
    }
    invalid = dict.fromkeys(["1,2,3", "1e999,0", "Infinity,0", "0,", None])
    check(
        spark, geo.haversine_metres(origin, geo.measured_point("text")), valid | invalid
    )


@pytest.mark.parametrize(
    ("mask", "for_analysts", "hidden"),
    [
        (
            masks.mask_email,
            {
                "rider@example.com": "r****@example.com",
                "é@a@b.example": "é****@a",
                None: None,
            },
            "****",
        ),
        (
            masks.mask_phone,
            {"+99 55501 43210": "****3210", "1-2": "****12", "": "****", None: None},
            "****",
        ),
        (
            masks.mask_position,
            {"12.971599,77.594566": "12.97,77.59", "47.315, -0.004,9": "47.32,0.00"}
            | dict.fromkeys(["1°,2°", "1", None]),
            "0.000000,0.000000",
        ),
    ],
)
def test_masks_by_role(spark, mask, for_analysts, hidden):
    check(
        spark, mask("text", F.lit("MANAGER")), {value: value for value in for_analysts}
    )
    check(spark, mask("text", F.lit("ANALYST")), for_analysts)
    for role in ("OPS", "manager", None):
        check(spark, mask("text", F.lit(role)), dict.fromkeys(for_analysts, hidden))


def test_safe_divide_avoids_double_rounding(spark):
    rng = Random(1)
    near_ties = [
        (5 * 10**14 - 1, 10**17),
        (5 * 10**14, 10**17),
        (-1, 200),
        (1, -200),
        (1, 201),
    ]
    pairs = near_ties + [
        (rng.randint(-(10**6), 10**6), rng.randint(1, 400)) for _ in range(200)
    ]
    with localcontext(prec=60):
        expected = [
            (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
        ]
    assert [
        row[0]
        for row in make_df(spark, "a long, b long", pairs)
        .select(safe_divide("a", "b"))
        .collect()
    ] == expected


def test_percent_returns_null_instead_of_raising(spark):
    pairs_df = make_df(spark, "a long, b long", [(1, 0), (None, 1), (1, None), (11, 1)])
    assert {row[0] for row in pairs_df.select(percent("a", "b")).collect()} == {None}
