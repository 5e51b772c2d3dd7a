"""Property tests: the Spark rules agree with the plain-Python rules on generated fields."""

import json
import string
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force as bf
from tidemark.functions import rules

NUMBER_TEXT = st.one_of(
    st.integers(min_value=-(10**25), max_value=10**25).map(str),
    st.decimals(allow_nan=False, allow_infinity=False, places=4, min_value=-(10**12), max_value=10**12).map(str),
    st.sampled_from(["1e3", "-2.5E2", "0.0", "-0", "007", "+5", ".5", "5.", "1,5", "0x10", "NaN", "", " ", "  12  "]),
)

SCALAR = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.decimals(allow_nan=False, allow_infinity=False, places=3, min_value=-(10**15), max_value=10**15),
    NUMBER_TEXT,
    NUMBER_TEXT.map(lambda t: f" {t}"),
    st.text(alphabet=string.printable + "éü版☂", max_size=12),
)
FIELD = st.one_of(SCALAR, st.lists(st.integers(), max_size=2), st.dictionaries(st.sampled_from("ab"), st.integers(), max_size=2))

TIME_TEXT = st.builds(
    lambda y, mo, d, h, mi, s, sep, tail, lead: f"{lead}{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{tail}",
    st.integers(0, 2100), st.integers(0, 14), st.integers(0, 33), st.integers(0, 26), st.integers(0, 61),
    st.integers(0, 61), st.sampled_from([" ", "T"]), st.sampled_from(["", ".123", " +0000", "x"]),
    st.sampled_from(["", " "]),
)


def _json_value(v):
    if isinstance(v, Decimal):
        return format(v, "f")
    return json.dumps(v)


def _bodies(values):
    out = []
    for i, v in enumerate(values):
        if v is bf.MISSING:
            out.append((i, "{}"))
        else:
            out.append((i, '{"f":' + _json_value(v) + "}"))
    return out


def _parsed_for_oracle(body):
    return bf.strict_json(body.encode())[1].get("f", bf.MISSING)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(FIELD, min_size=40, max_size=80))
def test_scalar_rules_match(spark, values):
    bodies = _bodies(values + [bf.MISSING])
    df = spark.createDataFrame(bodies, "i int, body string").select("i", F.parse_json("body").alias("d"))
    for mode in ("null", "sentinel"):
        got = {
            r["i"]: tuple(r)[1:]
            for r in df.select(
                "i",
                rules.long_rule(F.col("d"), "f", mode),
                rules.integer_rule(F.col("d"), "f", mode),
                rules.byte_rule(F.col("d"), "f", mode),
                rules.decimal_rule(F.col("d"), "f", mode),
            ).collect()
        }
        for i, body in bodies:
            v = _parsed_for_oracle(body)
            want = (bf.rule_long(v, mode), bf.rule_int(v, mode), bf.rule_byte(v, mode), bf.rule_decimal(v, mode))
            assert got[i] == want, (mode, body)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TIME_TEXT, min_size=40, max_size=80))
def test_time_rules_match(spark, texts):
    bodies = _bodies(texts + [None, bf.MISSING])
    df = spark.createDataFrame(bodies, "i int, body string").select("i", F.parse_json("body").alias("d"))
    got = {
        r["i"]: tuple(r)[1:]
        for r in df.select(
            "i",
            rules.timestamp_rule(F.col("d"), "f", "null"),
            rules.date_rule(F.col("d"), "f", "null"),
            rules.timestamp_rule(F.col("d"), "f", "sentinel"),
            rules.date_rule(F.col("d"), "f", "sentinel"),
        ).collect()
    }
    for i, body in bodies:
        v = _parsed_for_oracle(body)
        want = (bf.strict_ts(v), bf.strict_date(v), bf.lenient_ts_ms(v), bf.lenient_date_ms(v))
        assert got[i] == want, body
