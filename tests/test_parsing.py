"""Integer-text parsing against a direct Python statement of the rule."""

import re


from ledgerscope.functions.parsing import epoch_hour, epoch_month, is_integer_text, parse_decimal, parse_long

RULE = re.compile(r"^[ \t\n\r\f\v]*([+-]?[0-9]{1,38})[ \t\n\r\f\v]*$")

SAMPLES = [" 7 ", "+7", "-0", "\t12\n", "1_000", "0x10", "0x5208", "٣", "0" * 43 + "7", "9" * 38, "9" * 39,
           "-" + "9" * 38, "1e3", "1E3", "1.5", "1.", ".5", "NaN", "Infinity", "  ", "", "- 7", "+-7", "7 7",
           "12d", "12L", "9223372036854775807", "9223372036854775808", "-9223372036854775808", "\x0b7\x0b",
           "7\f", "\r\n5\r\n", "+", "-", "++7", "7+", "123.0", "  " + "1" * 37 + "  ", " " * 30 + "12", "0" * 30 + "12", "20.5", "2018-10-25 13:10:41 UTC", None]


def expected(text):
    m = RULE.match(text) if text is not None else None
    return int(m.group(1)) if m else None


def test_parsing_matches_rule(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "x string")
    rows = df.select("x", parse_decimal("x").alias("d"), parse_long("x").alias("l"),
                     is_integer_text("x").alias("ok")).collect()
    for r in rows:
        want = expected(r.x)
        assert (None if r.d is None else int(r.d)) == want, r.x
        fits = want is not None and -(2 ** 63) <= want < 2 ** 63
        assert r.l == (want if fits else None), r.x
        assert r.ok == (want is not None), r.x


def test_calendar_buckets_are_utc(spark):
    df = spark.createDataFrame([(1514764799,), (1514764800,), (-1,)], "s long")
    got = df.select(epoch_month("s").cast("string"), epoch_hour("s").cast("long")).collect()
    assert [tuple(r) for r in got] == [("2017-12-01", 1514761200), ("2018-01-01", 1514764800),
                                       ("1969-12-01", -3600)]


def test_parsing_matches_rule_on_generated_texts(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    texts = st.text(alphabet="0123456789+- \t.eExa", min_size=0, max_size=44)
    seen = []

    @settings(max_examples=400, suppress_health_check=list(HealthCheck), derandomize=True)
    @given(texts)
    def collect(text):
        seen.append(text)

    collect()
    padded = ["0" * n + "5" for n in range(30, 45)] + [" " * n + "5" for n in range(30, 45)]
    samples = sorted(set(seen + padded))
    df = spark.createDataFrame([(s,) for s in samples], "x string")
    for r in df.select("x", parse_decimal("x").alias("d"), is_integer_text("x").alias("ok")).collect():
        want = expected(r.x)
        assert (None if r.d is None else int(r.d)) == want, repr(r.x)
        assert r.ok == (want is not None), repr(r.x)
