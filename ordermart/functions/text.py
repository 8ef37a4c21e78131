"""Name normalisers as native Spark column expressions.

Three keys exist because each pipeline step normalises names its own way:

* ``match_key``   - the key the warehouse joins on: folded, lower case,
  ``-``/``_``/CR/LF as spaces, whitespace runs collapsed, ends trimmed.
* ``staging_key`` - the staged workbook key: folded, lower case, whitespace
  runs collapsed, ends trimmed, ``-`` and ``_`` kept.
* ``light_key``   - the consolidation key: folded, lower case, ends trimmed.

Folding transliterates Latin letters to ASCII and leaves other scripts
(Greek, CJK) untouched, accents included, so that distinct non-Latin names
never collapse to the same key.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that do not decompose under NFKD, with their ASCII spellings.
LATIN_EXPANSIONS = {
    "ß": "ss", "ẞ": "SS",
    "æ": "ae", "Æ": "AE",
    "œ": "oe", "Œ": "OE",
    "þ": "th", "Þ": "TH",
}
# One-to-one replacements: stroked letters, curly quotes and dashes.
LATIN_SINGLES = {
    "ø": "o", "Ø": "O",
    "ł": "l", "Ł": "L",
    "đ": "d", "Đ": "D",
    "ð": "d", "Ð": "D",
    "ı": "i",
    "‘": "'", "’": "'", "‚": "'", "‛": "'",
    "“": '"', "”": '"', "„": '"', "‟": '"',
    "–": "-", "—": "-",
}
# Capital sigma is lowered here so the result never depends on word position.
SCRIPT_LOWER = {"Σ": "σ"}

# Whitespace as Python's str.isspace sees it.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regex class, written with escapes both Java regex and RE2 accept.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
# Combining marks left after a Latin letter once it has been folded.
LATIN_COMBINING = r"([A-Za-z])[\x{300}-\x{36f}]+"
# Separators the match key reads as spaces, besides whitespace.
MATCH_SEPARATORS = "-_"


def _latin_decomposable() -> dict[str, str]:
    """Latin letters whose NFKD form is one ASCII letter plus combining marks."""
    table: dict[str, str] = {}
    for block_start, block_end in ((0x00C0, 0x024F), (0x1E00, 0x1EFF)):
        for code in range(block_start, block_end + 1):
            ch = chr(code)
            if "LATIN" not in unicodedata.name(ch, ""):
                continue
            decomposed = unicodedata.normalize("NFKD", ch)
            base = "".join(c for c in decomposed if not unicodedata.combining(c))
            base = LATIN_SINGLES.get(base, base)
            if len(base) == 1 and base.isascii() and base.isalpha() and base != ch:
                table[ch] = base
    return table


def _latin_ligatures() -> dict[str, str]:
    """Accented forms of the letters that need two ASCII letters, such as ae with an acute."""
    table = dict(LATIN_EXPANSIONS)
    for code in range(0x00C0, 0x0250):
        base = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c))
        if base in LATIN_EXPANSIONS:
            table[chr(code)] = LATIN_EXPANSIONS[base]
    return table


def fold_table() -> tuple[str, str, dict[str, str]]:
    """(from_chars, to_chars, expansions) describing the Latin fold."""
    singles = {**_latin_decomposable(), **LATIN_SINGLES, **SCRIPT_LOWER}
    from_chars = "".join(singles)
    to_chars = "".join(singles[c] for c in from_chars)
    return from_chars, to_chars, _latin_ligatures()


def _translate_pair(to_space: str) -> tuple[str, str]:
    """One translate table: the Latin fold, with ``to_space`` characters mapped to ' '.

    A character the fold turns into one of ``to_space`` (an en dash becomes
    '-') maps straight to ' ' as well.
    """
    singles = {**_latin_decomposable(), **LATIN_SINGLES, **SCRIPT_LOWER}
    table = {c: (" " if t in to_space else t) for c, t in singles.items()}
    table.update({c: " " for c in to_space})
    from_chars = "".join(table)
    return from_chars, "".join(table[c] for c in from_chars)


_FROM, _TO, _EXPAND = fold_table()
_MATCH_FROM, _MATCH_TO = _translate_pair(WHITESPACE_CHARS + MATCH_SEPARATORS)
_STAGING_FROM, _STAGING_TO = _translate_pair(WHITESPACE_CHARS)


def _expand_and_clean(s: Column) -> Column:
    for src, dst in _EXPAND.items():
        s = F.replace(s, F.lit(src), F.lit(dst))
    # Written without a guard: a conditional would repeat the whole chain
    # above in the generated code and cost far more to compile than it saves.
    return F.regexp_replace(s, LATIN_COMBINING, "$1")


def fold_latin(c: Column) -> Column:
    """Transliterate Latin letters, curly quotes and dashes to ASCII."""
    return _expand_and_clean(F.translate(c, _FROM, _TO))


def _single_spaced(s: Column) -> Column:
    """Runs of spaces as one space, ends trimmed (every whitespace is a space by now)."""
    return F.trim(F.regexp_replace(s, " {2,}", " "))


def trim_whitespace(c: Column) -> Column:
    """The text without whitespace at its ends."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def match_key(c: Column | str) -> Column:
    """Join key of a name; null gives ''."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.translate(F.coalesce(c, F.lit("")), _MATCH_FROM, _MATCH_TO)
    return _single_spaced(F.lower(_expand_and_clean(s)))


def staging_key(c: Column | str) -> Column:
    """Staging key of a name: separators kept; null gives ''."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.translate(F.coalesce(c, F.lit("")), _STAGING_FROM, _STAGING_TO)
    return _single_spaced(F.lower(_expand_and_clean(s)))


def light_key(c: Column | str) -> Column:
    """Light key of a name: only folded, lower-cased and trimmed; null gives ''."""
    c = F.col(c) if isinstance(c, str) else c
    return trim_whitespace(F.lower(fold_latin(F.coalesce(c, F.lit("")))))


def concat_strict(a: Column | str, sep: str, b: Column | str) -> Column:
    """``a + sep + b``, null when either part is null."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.concat(a, F.lit(sep), b)


def concat_filled(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` with null parts read as ''; the space always stays."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))
