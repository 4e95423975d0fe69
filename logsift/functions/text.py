"""Text column expressions: cleaning, tokens, lengths and regex dialect helpers.

Log lines are free text in many scripts, so character classes follow Unicode: a word
character is a letter, a digit or an underscore, and white space is any Unicode space or
the four ASCII information separators. Java's own ``\\b``, ``\\w`` and ``\\s`` are ASCII
unless asked otherwise and differ on combining marks, so every expression here spells the
classes out and runs inside the JVM as an ordinary ``regexp_*`` function.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"
DIGIT = r"\p{Nd}"
BOUNDARY = rf"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"
NOT_BOUNDARY = rf"(?:(?<={WORD})(?={WORD})|(?<!{WORD})(?!{WORD}))"

# Cleaning steps, applied in this order: drop ISO-like timestamps up to the next capital Z,
# mask dotted quads, mask runs of five or more ASCII digits, collapse white space.
TIMESTAMP_SPAN = rf"(?s){DIGIT}{{4}}-{DIGIT}{{2}}-{DIGIT}{{2}}.*?Z"
# Digits are word characters, so no word character around them is all that a word boundary asks.
# Most places hold no digit: looking for one first saves looking back from all of them.
DOTTED_QUAD = rf"(?={DIGIT})(?<!{WORD}){DIGIT}{{1,3}}\.{DIGIT}{{1,3}}\.{DIGIT}{{1,3}}\.{DIGIT}{{1,3}}(?!{WORD})"
LONG_NUMBER = rf"(?=[0-9])(?<!{WORD})[0-9]{{5,}}(?!{WORD})"
IP_MASK = "IP_ADDR"
NUMBER_MASK = "NUM_ID"

# A token is a run of word characters or one character that is neither word nor space.
TOKEN = rf"({WORD}+|[^\p{{L}}\p{{N}}_\p{{IsWhite_Space}}\x1c-\x1f])"

_ESCAPE = re.compile(r"\\(.)", re.S)
_SHORTHANDS = {
    "b": BOUNDARY,
    "B": NOT_BOUNDARY,
    "w": WORD,
    "W": NON_WORD,
    "s": SPACE,
    "S": NON_SPACE,
    "d": DIGIT,
    "D": r"\P{Nd}",
}
_CLASS_SHORTHANDS = {"w": WORD, "W": NON_WORD, "s": SPACE, "S": NON_SPACE, "d": DIGIT, "D": r"\P{Nd}"}


def to_java_regex(pattern: str) -> str:
    """Rewrite Unicode-style shorthands (``\\b``, ``\\w``, ``\\s``, ``\\d`` and negations) for Java.

    Inside a bracket class only the class shorthands are rewritten (as nested classes,
    which Java supports). Every other escape is kept as written.
    """
    out = []
    depth = 0
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            table = _CLASS_SHORTHANDS if depth else _SHORTHANDS
            out.append(table.get(nxt, ch + nxt))
            i += 2
            continue
        if ch == "[":
            depth += 1
        elif ch == "]" and depth:
            depth -= 1
        out.append(ch)
        i += 1
    return "".join(out)


_METACHARACTERS = set(".^$*+?()[]{}|\\")


def literal_core(pattern: str) -> str | None:
    """The literal text a pattern needs, if it is a literal with optional ``\\b`` anchors.

    Such rules can be tested with a byte search before (or instead of) the regex engine.
    Returns None for any other pattern.
    """
    core = pattern.replace("\\b", "")
    if not core or any(ch in _METACHARACTERS for ch in core):
        return None
    return core


def text_or_empty(col: Column | str) -> Column:
    """The column with null read as the empty string."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def clean_text(col: Column | str) -> Column:
    """Normalised text: timestamps dropped, IPs and long numbers masked, spaces collapsed, lower case."""
    text = text_or_empty(col)
    text = F.regexp_replace(text, TIMESTAMP_SPAN, "")
    text = F.regexp_replace(text, DOTTED_QUAD, IP_MASK)
    text = F.regexp_replace(text, LONG_NUMBER, NUMBER_MASK)
    text = F.regexp_replace(text, SPACE + "+", " ")
    return F.lower(F.trim(text))


def tokens(col: Column | str) -> Column:
    """Word runs and single punctuation marks, left to right, case kept."""
    return F.regexp_extract_all(text_or_empty(col), F.lit(TOKEN), F.lit(1))


def each_token(df: DataFrame, text: Column | str, *keep: Column | str) -> DataFrame:
    """One row per ``token`` of ``text``, beside the columns to ``keep``.

    Those columns and the list of tokens are made once per text, not once per token. The explode is an
    outer one, without its nulls: for a plain one Spark first looks whether a text has tokens,
    which runs all patterns again.
    """
    found = df.select(*keep, tokens(text).alias("token"))
    return found.withColumn("token", F.explode_outer("token")).where("token IS NOT NULL")


def char_count(col: Column | str) -> Column:
    """Number of Unicode code points; null counts as empty."""
    return F.char_length(text_or_empty(col)).cast("int")


def word_count(col: Column | str) -> Column:
    """Number of maximal runs of non-space characters (not tokens)."""
    return F.regexp_count(text_or_empty(col), F.lit(NON_SPACE + "+")).cast("int")
