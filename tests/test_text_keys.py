"""Name keys: hand-written cases, laws, and random strings against a plain-Python statement."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.functions import text as T

WS = re.compile("[" + re.escape(T.WHITESPACE_CHARS) + "]+")


def _fold(s: str) -> str:
    from_chars, to_chars, expand = T.fold_table()
    s = s.translate(str.maketrans(from_chars, to_chars))
    for a, b in expand.items():
        s = s.replace(a, b)
    return re.sub(r"([A-Za-z])[̀-ͯ]+", r"\1", s)


def py_match(s):
    s = _fold(s or "").lower()
    for ch in "-_\r\n":
        s = s.replace(ch, " ")
    return WS.sub(" ", s).strip(T.WHITESPACE_CHARS)


def py_staging(s):
    return WS.sub(" ", _fold(s or "").lower()).strip(T.WHITESPACE_CHARS)


def py_light(s):
    return _fold(s or "").lower().strip(T.WHITESPACE_CHARS)


def _keys(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", T.match_key("s").alias("m"), T.staging_key("s").alias("st"),
                     T.light_key("s").alias("l")).collect()
    return {r.i: (r.m, r.st, r.l) for r in rows}


def test_hand_written_cases(spark):
    got = _keys(spark, [" Café-du_Port  Sud ", "Straße", "L’Œuf", "東京", None, "ΟΔΟΣ", "Ærø–Øst  Co",
                        "éclair", "Άλφα"])
    assert got[0] == ("cafe du port sud", "cafe-du_port sud", "cafe-du_port  sud")
    assert got[1][0] == "strasse"
    assert got[2][0] == "l'oeuf"
    assert got[3][0] == "東京"
    assert got[4] == ("", "", "")
    assert got[5][0] == "οδοσ"
    assert got[6] == ("aero ost co", "aero-ost co", "aero-ost  co")
    assert got[7][0] == "eclair"
    # Other scripts keep their accents.
    assert got[8][0] == "άλφα"


def test_keys_are_idempotent_and_ignore_latin_case_and_accents(spark):
    values = ["  Müller--Lüdenscheidt_GmbH ", "MULLER LUDENSCHEIDT GMBH", "muller ludenscheidt gmbh"]
    got = _keys(spark, values)
    assert len({v[0] for v in got.values()}) == 1
    again = _keys(spark, [v[0] for v in got.values()])
    assert [v[0] for v in again.values()] == [v[0] for v in got.values()]


_ALPHABET = st.sampled_from(
    list("aAzZ09 -_'.,&") + list("éÉüÜøØßæÆœŒþÞłŁđĐñÑçÅå’“–—") + list("ΣσΆάλ東京")
    + list(T.WHITESPACE_CHARS) + ["́", "̈"]
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(_ALPHABET, max_size=24)), min_size=1, max_size=25))
def test_random_strings_match_plain_python(spark, values):
    got = _keys(spark, values)
    for i, v in enumerate(values):
        assert got[i] == (py_match(v), py_staging(v), py_light(v)), repr(v)


def test_no_python_in_key_plans(spark):
    df = spark.createDataFrame([("x",)], "s string").select(T.match_key("s"), T.staging_key("s"), T.light_key("s"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
