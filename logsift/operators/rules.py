"""Weighted regex rule classification as plain column expressions.

The rule set (one row per pattern: class, class order, weight) is small reference data, so
it is read once when the plan is built and turned into literal ``rlike`` expressions. Each
pattern therefore compiles once per task, runs inside whole-stage code generation and needs
no shuffle and no Python worker. Every row's matches are computed once into a boolean array
column; scores, the fallback, probabilities and the prediction all derive from that array,
so no pattern is evaluated twice for the same row.

Semantics: the text searched is the raw line lower-cased (null as ''); a class scores the
largest weight among its matching rules, or 0.01 when none matches (maximum, never sum);
probabilities are scores divided by their sum; the first class with the top score wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.text import literal_core, text_or_empty, to_java_regex

NO_MATCH_SCORE = 0.01
FALLBACK_CEILING = 0.05
FALLBACK_SCORE = 0.6
EXPLICIT_MIN_SCORE = 0.55
FALLBACK_CLASS = "normal_operation"

MATCHED = "_rule_matched"
SEARCH = "_rule_text"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    cause: str
    class_index: int
    pattern: str
    weight: float


@dataclass(frozen=True)
class RuleSet:
    """Rules in rule_id order and the class list in class order."""

    rules: tuple[Rule, ...]
    classes: tuple[str, ...]

    @classmethod
    def from_rows(cls, rows) -> "RuleSet":
        rules = tuple(sorted(
            (Rule(int(r["rule_id"]), r["cause"], int(r["class_index"]), r["pattern"], float(r["weight"]))
             for r in rows),
            key=lambda r: r.rule_id))
        order = {}
        for rule in rules:
            known = order.setdefault(rule.cause, rule.class_index)
            if known != rule.class_index:
                raise ValueError(f"class {rule.cause} has two class indexes")
        classes = tuple(c for c, _ in sorted(order.items(), key=lambda kv: (kv[1], kv[0])))
        return cls(rules, classes)

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> "RuleSet":
        return cls.from_rows([r.asDict() for r in rules_df.collect()])

    @property
    def fallback(self) -> str:
        return FALLBACK_CLASS if FALLBACK_CLASS in self.classes else self.classes[-1]

    def class_position(self, cause: str) -> int:
        return self.classes.index(cause)


def search_text(col: Column | str) -> Column:
    """The text rules search: the raw line, null as '', lower-cased."""
    return F.lower(text_or_empty(col))


def _materialised(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row ``inline`` (a generator) instead of a projection.

    Catalyst pushes filters through projections by substituting their expressions, so a
    filter on a value derived from the rule matches (an alert flag, an abstention) would
    copy every pattern into the filter and run it several times per row. A filter cannot
    be pushed below a generator's output, so the patterns run exactly once per row and only
    small arithmetic over the generated columns is ever duplicated.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def rule_hit(text: Column, pattern: str) -> Column:
    """Whether ``pattern`` is found in ``text``.

    A literal pattern is a byte search on the UTF-8 text. A literal between word
    boundaries is byte-searched first and only candidate lines pay for the regex, which
    checks the boundaries. Other patterns run as regular expressions.
    """
    core = literal_core(pattern)
    if core is None:
        return text.rlike(to_java_regex(pattern))
    found = text.contains(F.lit(core))
    if core == pattern:
        return found
    return F.when(found, text.rlike(to_java_regex(pattern))).otherwise(F.lit(False))


def _with_search_text(df: DataFrame, text_col: str) -> DataFrame:
    """Lower-case the text once per row; every rule then searches this column."""
    return df.withColumn(SEARCH, search_text(text_col))


def _rule_hits(rules: RuleSet) -> list[Column]:
    text = F.col(SEARCH)
    return [rule_hit(text, r.pattern) for r in rules.rules]


def _scores_from(hits: list[Column], rules: RuleSet) -> Column:
    per_class = []
    for cls in rules.classes:
        weights = [F.when(hits[k], F.lit(r.weight)) for k, r in enumerate(rules.rules) if r.cause == cls]
        per_class.append(F.greatest(F.lit(NO_MATCH_SCORE), *weights) if weights else F.lit(NO_MATCH_SCORE))
    return F.array(*per_class)


def with_rule_matches(df: DataFrame, rules: RuleSet, text_col: str = "log") -> DataFrame:
    """Add one boolean per rule (rule_id order) telling whether its pattern is found."""
    searched = _with_search_text(df, text_col)
    return _materialised(searched, **{MATCHED: F.array(*_rule_hits(rules))}).drop(SEARCH)


def _largest(values: list[Column]) -> Column:
    return values[0] if len(values) == 1 else F.greatest(*values)


def _left_sum(values: list[Column]) -> Column:
    """Sum in list order, as a sequential sum of the same doubles gives."""
    total = values[0]
    for v in values[1:]:
        total = total + v
    return total


def score_rules(df: DataFrame, rules: RuleSet, text_col: str = "log", keep_matches: bool = False) -> DataFrame:
    """Add ``scores``: per class in class order, the largest matching weight or 0.01.

    With ``keep_matches`` the per-rule booleans are kept as well (for coverage reports) and
    the scores are derived from them, so each pattern still runs once.
    """
    if keep_matches:
        matched = with_rule_matches(df, rules, text_col)
        hits = [F.col(MATCHED)[k] for k in range(len(rules.rules))]
        return matched.withColumn("scores", _scores_from(hits, rules))
    searched = _with_search_text(df, text_col)
    return _materialised(searched, scores=_scores_from(_rule_hits(rules), rules)).drop(SEARCH)


def _with_decision(scored: DataFrame, rules: RuleSet, values: list[Column], answers: Column | None) -> DataFrame:
    """Probabilities, prediction index, prediction and confidence from per-class values.

    Plain arithmetic per class over the materialised scores (no lambda functions, so it
    stays in generated code); a filter pushed through it copies only this arithmetic.
    """
    total = _left_sum(values)
    probs = F.array(*[v / total for v in values])
    vector = F.array(*values)
    index = (F.array_position(vector, F.array_max(vector)) - 1).cast("int")
    found = scored.select("*", probs.alias("_found"), index.alias("_best"))
    decided = _materialised(found, probabilities=F.col("_found"), prediction_index=F.col("_best") if answers is None else F.when(answers, F.col("_best")))
    classes = F.array(*[F.lit(c) for c in rules.classes])
    # element_at over a literal array claims to be non-null; the guard keeps abstentions null.
    return (decided.drop("_found", "_best")
            .withColumn("prediction", F.when(F.col("prediction_index").isNotNull(),
                                             F.element_at(classes, F.col("prediction_index") + 1)))
            .withColumn("confidence", F.when(F.col("prediction_index").isNotNull(),
                                             F.element_at(F.col("probabilities"), F.col("prediction_index") + 1))))


def classify_rules(df: DataFrame, rules: RuleSet, text_col: str = "log", keep_matches: bool = False) -> DataFrame:
    """Rule class with a fallback: adds scores, probabilities, prediction, prediction_index, confidence.

    When the best score is at most 0.05 (nothing matched) the fallback class
    (normal_operation, else the last class) is scored 0.6 before normalising.
    """
    fallback = rules.class_position(rules.fallback)
    scored = score_rules(df, rules, text_col, keep_matches=keep_matches)
    raw = [F.col("scores")[i] for i in range(len(rules.classes))]
    adjusted = list(raw)
    adjusted[fallback] = F.when(_largest(raw) <= F.lit(FALLBACK_CEILING), F.lit(FALLBACK_SCORE)).otherwise(raw[fallback])
    out = _with_decision(scored, rules, adjusted, None)
    return out if keep_matches else out.drop(MATCHED)


def classify_explicit(df: DataFrame, rules: RuleSet, text_col: str = "log",
                      min_score: float = EXPLICIT_MIN_SCORE, keep_matches: bool = False) -> DataFrame:
    """Rule class only when the best score reaches ``min_score``; otherwise prediction and confidence are null."""
    scored = score_rules(df, rules, text_col, keep_matches=keep_matches)
    raw = [F.col("scores")[i] for i in range(len(rules.classes))]
    out = _with_decision(scored, rules, raw, _largest(raw) >= F.lit(min_score))
    return out if keep_matches else out.drop(MATCHED)


def probability_map(rules: RuleSet, probabilities: Column | str = "probabilities") -> Column:
    """Class name to probability, as a map column."""
    probs = F.col(probabilities) if isinstance(probabilities, str) else probabilities
    return F.map_from_arrays(F.array(*[F.lit(c) for c in rules.classes]), probs)


def top_k_classes(df: DataFrame, rules: RuleSet, k: int = 3, id_col: str = "log_id") -> DataFrame:
    """The k likeliest classes per row from ``probabilities``; equal probabilities rank the
    higher class index first. One row per (id, rank); computed within the row, no shuffle."""
    pairs = F.array(*[F.struct(F.col("probabilities")[i].alias("probability"), F.lit(i).alias("index"))
                      for i in range(len(rules.classes))])
    classes = F.array(*[F.lit(c) for c in rules.classes])
    best = F.transform(F.slice(F.sort_array(pairs, asc=False), 1, k), lambda pair, i: F.struct(
        (i + 1).cast("int").alias("rank"), classes[pair["index"]].alias("cls"), pair["probability"].alias("probability")))
    return df.select(id_col, F.inline(best))


def rule_hit_counts(df: DataFrame, rules: RuleSet, text_col: str = "log") -> DataFrame:
    """Per rule: lines it matches, and lines where it decides the prediction.

    A rule is decisive on a line when its class is the predicted class and its weight equals
    that class's score. One global aggregate with partial sums per task: the shuffle carries
    one row per task, however large or skewed the input is.
    """
    classified = classify_rules(df, rules, text_col, keep_matches=True)
    matched = F.col(MATCHED)
    aggs = []
    for k, r in enumerate(rules.rules):
        pos = rules.class_position(r.cause)
        decisive = (matched[k] & (F.col("prediction_index") == F.lit(pos))
                    & (F.col("scores")[pos] == F.lit(r.weight)))
        aggs.append(F.count_if(matched[k]).alias(f"lines_{k}"))
        aggs.append(F.count_if(decisive).alias(f"decisive_{k}"))
    totals = classified.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(r.rule_id).cast("int").alias("rule_id"), F.lit(r.cause).alias("cause"),
                              F.col(f"lines_{k}").alias("lines"), F.col(f"decisive_{k}").alias("decisive"))
                     for k, r in enumerate(rules.rules)])
    return totals.select(F.inline(rows))
