"""Test column functions on edge cases and against pure Python reference implementations."""

import re
from decimal import Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ghg_ledger.functions import numbers
from ghg_ledger.functions.text import fold_name
from ghg_ledger.functions.uids import canonical_uid
from ghg_ledger.functions.values import notation_labels, unknown_notation_bits
from ghg_ledger.schemas import DECIMAL
from ghg_ledger.session import setting
from ghg_ledger.sources.tables import create_literal_df
from tests.support import uid

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
MAX_DECIMAL = Decimal("99999999999999999999.999999999999999999")
decimals = st.integers(-(10**38) + 1, 10**38 - 1).map(
    lambda unscaled: Decimal(f"{unscaled}e-18")
)


def evaluate(spark, function, rows, *dtypes):
    """Apply a column function to each tuple of arguments."""
    df = create_literal_df(
        spark, rows, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes))
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def check(spark, function, expected, dtype="string"):
    actual = evaluate(spark, function, [[value] for value in expected], dtype)
    assert dict(zip(expected, actual, strict=True)) == expected


def test_canonical_uid_accepts_only_valid_formats(spark):
    base = uid(10)
    valid = [
        base,
        base.upper(),
        f"{{{base}}}",
        f"}}{base}{{{{",
        f"urn:uuid:{base}",
        base.replace("-", ""),
    ]
    invalid = [
        None,
        "",
        "not-a-uuid",
        f" {base}",
        f"{base}\n",
        f"URN:UUID:{base}",
        base[:-1] + "٣",
        base + "0",
    ]
    check(spark, canonical_uid, dict.fromkeys(valid, base) | dict.fromkeys(invalid))


@hypothesis_settings
@given(
    st.lists(
        st.permutations(
            ["0123abcd", "ABCDEF01"] * 2 + ["-", "urn:", "uu", "id:", "{", "}"]
        ),
        min_size=20,
    )
)
def test_canonical_uid_matches_reference_and_is_idempotent(spark, permutations):
    def reference_canonical_uid(text):
        digits = (
            text.replace("urn:", "")
            .replace("uuid:", "")
            .strip("{}")
            .replace("-", "")
            .lower()
        )
        match = re.fullmatch(
            "([0-9a-f]{8})" + "([0-9a-f]{4})" * 3 + "([0-9a-f]{12})", digits
        )
        return match and "-".join(match.groups())

    texts = [
        "".join(part for part in parts if part not in excluded)
        for parts in permutations
        for excluded in ("", "uu id: }")
    ]
    expected = {text: reference_canonical_uid(text) for text in texts}
    check(spark, canonical_uid, expected)
    check(spark, canonical_uid, {value: value for value in expected.values()})


def test_fold_name_lowercases_strips_accents_and_trims_spaces(spark):
    expected = {
        " ÑEEMBUCÚ ": "neembucu",
        "N\u0303andu\u0301": "nandu",
        "Güi  Rá": "gui  ra",
        "ЁЖ": "еж",
        "\tA": "\ta",
    }
    check(spark, fold_name, expected | {None: None})


def test_decodes_notation_bitmasks(spark):
    check(
        spark,
        notation_labels,
        {288: "NA,NO", 2056: "C", 0: "", 1: "", -1: "C,IE,NA,NE,NO", None: None},
        "int",
    )
    check(
        spark, unknown_notation_bits, {288: 0, 261: 5, -1: -134953, None: None}, "int"
    )


def test_decimals_are_parsed_strictly(spark):
    valid = {
        "+.5E+1": "5",
        "5.": "5",
        "-1.0000000000000000005": "-1.000000000000000001",
        "0e400": "0",
        "1e-99999999": "0",
    }
    invalid = [
        None,
        "",
        ".",
        "12,5",
        "1e",
        "1e20",
        "1e99999999999",
        "NaN",
        "1f",
        " 1",
        "1\n",
        "٣",
    ]
    check(
        spark,
        numbers.parse_decimal,
        {text: Decimal(value) for text, value in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_parse_integer_rejects_fractions_and_overflow(spark):
    valid = {"2004": 2004, "2004.0": 2004, "2.004e3": 2004, "-2147483648": -(2**31)}
    check(
        spark,
        numbers.parse_integer,
        valid | dict.fromkeys(["2004.5", "2004/2005", "2147483648", "1e-30"]),
    )


def test_plain_digits_is_independent_of_ansi_mode(spark):
    texts = ["1.5", "-0.25", "100", "0", "0.000000000000000001", str(MAX_DECIMAL)]
    for ansi_enabled in ("true", "false"):
        with setting(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            check(
                spark,
                numbers.plain_digits,
                {Decimal(text): text for text in texts},
                DECIMAL,
            )


@hypothesis_settings
@given(st.lists(st.tuples(decimals, decimals), min_size=20))
def test_exact_difference_preserves_precision(spark, pairs):
    pairs = [
        *pairs,
        (MAX_DECIMAL, Decimal("1e-18")),
        (MAX_DECIMAL, Decimal(-1)),
        (Decimal(0), MAX_DECIMAL),
    ]
    differences = [Context(prec=60).subtract(left, right) for left, right in pairs]
    expected = [
        value if value.copy_abs() <= MAX_DECIMAL else None for value in differences
    ]
    assert (
        evaluate(spark, numbers.exact_difference, pairs, DECIMAL, DECIMAL) == expected
    )


def test_ratio_is_compared_before_rounding(spark):
    cases = [("1", "20"), ("1.000000000000000001", "20"), ("1", "0"), ("9e19", "9e19")]
    pairs = [tuple(map(Decimal, case)) for case in cases]
    actual = evaluate(
        spark,
        lambda num, denom: numbers.ratio_at_most(num, denom, 0.05),
        pairs,
        DECIMAL,
        DECIMAL,
    )
    assert actual == [True, False, None, False]
