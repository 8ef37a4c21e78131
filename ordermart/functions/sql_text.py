"""The same normalisation and parsing rules written as DuckDB SQL expressions.

These render the rules of ``text`` and ``parsing`` as SQL text over the same
character tables and patterns, so an independent SQL statement of a query can
be checked against the Spark job.
"""

from __future__ import annotations

from ordermart.functions.text import LATIN_COMBINING, WHITESPACE_CLASS, fold_table

# Cells the rules accept, matched in full.
DATE_CELL = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATETIME_CELL = DATE_CELL + " [0-9]{2}:[0-9]{2}:[0-5][0-9]"
US_DATE_CELL = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
NUMBER_CELL = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"

_FROM, _TO, _EXPAND = fold_table()


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def fold_sql(x: str) -> str:
    out = f"translate({x}, {lit(_FROM)}, {lit(_TO)})"
    for src, dst in _EXPAND.items():
        out = f"replace({out}, {lit(src)}, {lit(dst)})"
    return f"regexp_replace({out}, {lit(LATIN_COMBINING)}, '\\1', 'g')"


def _collapse(x: str) -> str:
    return f"regexp_replace({x}, {lit(WHITESPACE_CLASS + '+')}, ' ', 'g')"


def _trim(x: str) -> str:
    pattern = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    return f"regexp_replace({x}, {lit(pattern)}, '', 'g')"


def _folded_lower(x: str) -> str:
    return "lower(" + fold_sql(f"coalesce({x}, '')") + ")"


def match_key_sql(x: str) -> str:
    s = f"translate({_folded_lower(x)}, '-_' || chr(13) || chr(10), '    ')"
    return _trim(_collapse(s))


def staging_key_sql(x: str) -> str:
    return _trim(_collapse(_folded_lower(x)))


def light_key_sql(x: str) -> str:
    return _trim(_folded_lower(x))


def concat_filled_sql(first: str, last: str) -> str:
    return f"(coalesce({first}, '') || ' ' || coalesce({last}, ''))"


def concat_strict_sql(a: str, sep: str, b: str) -> str:
    return f"({a} || {lit(sep)} || {b})"


def workbook_datetime_sql(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, {lit(DATETIME_CELL)}) "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({x}, {lit(DATE_CELL)}) THEN try_strptime({x}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({x}, {lit(US_DATE_CELL)}) THEN try_strptime({x}, '%m/%d/%Y') "
        f"ELSE NULL END)"
    )


def is_number_text_sql(x: str) -> str:
    return f"coalesce(regexp_full_match({_trim(x)}, {lit(NUMBER_CELL)}), false)"


def amount_text_sql(x: str) -> str:
    return f"coalesce(CASE WHEN {is_number_text_sql(x)} THEN TRY_CAST({_trim(x)} AS DOUBLE) END, 0.0)"


def clean_amount_sql(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR isnan({x}) THEN 0.0 ELSE CAST({x} AS DOUBLE) END)"


def percent_sql(part: str, total: str) -> str:
    return (
        f"coalesce(CASE WHEN {total} = 0 THEN NULL ELSE "
        f"round_even(CAST({part} AS DOUBLE) / {total} * 10000, 0) / 100 END, 0.0)"
    )


def date_key_sql(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"
