"""Shared pieces of the reference SQL that states, in DuckDB, what several jobs compute.

The jobs themselves run on Spark; these strings exist so that tests can compute the same
results a second, independent way over the same stored tables (registered as views under
their own names). DuckDB's regular expressions are RE2: ``\\b``, ``\\w`` and ``\\s`` are
ASCII there and look-around is missing, so word boundaries are spelled as a neighbouring
character class (or an end of text) and white space as the explicit Unicode set.
"""

from __future__ import annotations

# A word character (Unicode letter, digit or underscore) and its complement.
WORD = r"[\pL\pN_]"
NON_WORD = r"[^\pL\pN_]"
# Unicode white space plus the four ASCII information separators.
SPACE = (r"[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
         r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
NON_SPACE = SPACE.replace("[", "[^", 1)

_QUAD = r"\p{Nd}{1,3}\.\p{Nd}{1,3}\.\p{Nd}{1,3}\.\p{Nd}{1,3}"
_IP = rf"(^|{NON_WORD}){_QUAD}({NON_WORD}|$)"
_NUM = rf"(^|{NON_WORD})[0-9]{{5,}}({NON_WORD}|$)"


def clean_sql(text: str) -> str:
    """SQL for the cleaned form of ``text``.

    A match consumes its neighbouring boundary character, so a second pass catches the
    matches that shared a neighbour with an earlier one.
    """
    x = f"coalesce({text}, '')"
    x = rf"regexp_replace({x}, '(?s)\p{{Nd}}{{4}}-\p{{Nd}}{{2}}-\p{{Nd}}{{2}}.*?Z', '', 'g')"
    for _ in range(2):
        x = rf"regexp_replace({x}, '{_IP}', '\1IP_ADDR\2', 'g')"
    for _ in range(2):
        x = rf"regexp_replace({x}, '{_NUM}', '\1NUM_ID\2', 'g')"
    x = f"regexp_replace({x}, '{SPACE}+', ' ', 'g')"
    return f"lower(trim({x}))"


def tokens_sql(text: str) -> str:
    """SQL for the token list of ``text``: word runs and single other non-space characters."""
    other = SPACE.replace("[", r"[^\pL\pN_", 1)
    return rf"regexp_extract_all(coalesce({text}, ''), '{WORD}+|{other}')"


def word_count_sql(text: str) -> str:
    return f"len(regexp_extract_all(coalesce({text}, ''), '{NON_SPACE}+'))"


# Each rule pattern is a literal between optional word boundaries. Both the text and the
# pattern get a marker character at every edge of a word run; a boundary in the pattern
# becomes that marker, and a match is then a plain substring search (no per-row regex).
_MARK = "chr(57344)"


def _marked(x: str) -> str:
    return f"regexp_replace({x}, '({WORD}+)', {_MARK} || '\\1' || {_MARK}, 'g')"


_CORE = r"replace(pattern, '\b', '')"
RULE_MARKED = (f"(CASE WHEN starts_with(pattern, '\\b') THEN {_MARK} ELSE '' END) || trim({_marked(_CORE)}, {_MARK}) "
               f"|| (CASE WHEN ends_with(pattern, '\\b') THEN {_MARK} ELSE '' END)")


def rule_grid_ctes(texts: str) -> str:
    """CTEs over ``texts(id, text)``: ``matches`` (id, rule), ``hits`` and ``grid(id, class_index, cause, s)``.

    Rules match by substring search on the marked text (see ``RULE_MARKED``).

    ``s`` is the class score (largest matching weight, else 0.01); ``fb`` adds the fallback
    (0.6 for normal_operation when nothing scores above 0.05); ``probs`` holds the
    normalised fallback scores with the winning class.
    """
    return f"""
texts AS (SELECT id, text, {_marked("lower(coalesce(text, ''))")} AS mt FROM ({texts})),
rules_re AS (SELECT rule_id, cause, class_index, weight, {RULE_MARKED} AS mp FROM cause_rules),
classes AS (SELECT DISTINCT class_index, cause FROM cause_rules),
matches AS (
  SELECT t.id, r.rule_id, r.cause, r.class_index, r.weight
  FROM texts t JOIN rules_re r ON contains(t.mt, r.mp)),
hits AS (SELECT id, class_index, max(weight) AS w FROM matches GROUP BY id, class_index),
grid AS (
  SELECT t.id, c.class_index, c.cause, coalesce(h.w, 0.01)::DOUBLE AS s
  FROM texts t CROSS JOIN classes c LEFT JOIN hits h ON h.id = t.id AND h.class_index = c.class_index),
fb AS (
  SELECT id, class_index, cause, s,
    CASE WHEN cause = 'normal_operation' AND max(s) OVER (PARTITION BY id) <= 0.05 THEN 0.6 ELSE s END AS f
  FROM grid),
probs AS (
  SELECT id, class_index, cause, s, f, f / sum(f) OVER (PARTITION BY id) AS p,
    first(cause ORDER BY f DESC, class_index) OVER (PARTITION BY id) AS winner
  FROM fb),
decided AS (
  SELECT id, any_value(winner) AS prediction, max(p) AS confidence,
    list(p ORDER BY class_index) AS probabilities, list(cause ORDER BY class_index) AS class_names,
    list(s ORDER BY class_index) AS scores
  FROM probs GROUP BY id)"""


def percent_sql(x: str) -> str:
    """Two-decimal percent text of a fraction; null stays null."""
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE printf('%.2f', {x} * 100.0) || '%' END"


# Lenient ISO-8601 parse: date, 'T' or space, hh:mm, optional seconds and fraction (cut to
# microseconds), optional 'Z' or offset; a time without a zone is UTC. Others give null.
ISO_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(\.\d+)?([Zz]|[+-]\d{2}:?\d{2})?$"


def event_time_sql(raw: str) -> str:
    t = f"trim({raw})"

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{ISO_TIME}', {i})"

    zone = rf"regexp_replace(upper({g(5)}), '^([+-]\d{{2}})(\d{{2}})$', '\1:\2')"
    text = (f"{g(1)} || ' ' || {g(2)} || (CASE WHEN {g(3)} = '' THEN ':00' ELSE {g(3)} END) || left({g(4)}, 7) "
            f"|| (CASE WHEN {zone} IN ('', 'Z') THEN '+00:00' ELSE {zone} END)")
    return (f"(CASE WHEN regexp_matches({t}, '{ISO_TIME}') THEN try_cast(({text}) AS TIMESTAMPTZ) END)")
