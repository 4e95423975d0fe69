"""Cause catalog enrichment: a left join with defaults for unknown causes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.formatting import title_words

DEFAULT_SEVERITY = "LOW"
DEFAULT_PRIORITY = "LOW"
DEFAULT_CONTACT = "Operations Team"
# Action text for a cause the catalog does not know.
DEFAULT_ACTIONS = ("Investigate manually",)

DETAIL_COLUMNS = ("label", "severity", "priority", "contact", "symptoms", "actions")


def enrich_causes(df: DataFrame, catalog: DataFrame, cause_col: str = "cause", prefix: str = "") -> DataFrame:
    """Add label, severity, priority, contact, symptoms and actions for ``cause_col``.

    Known causes take the catalog's values; unknown ones get a label made from the cause
    name, LOW severity and priority, the operations contact, no symptoms and one action.
    The catalog is small enough for Spark to broadcast, so the large side is not shuffled.
    """
    cat = catalog.select(
        F.col("cause").alias("_cat_cause"),
        *[F.col(c).alias(f"_cat_{c}") for c in DETAIL_COLUMNS],
    )
    joined = df.join(cat, F.col(cause_col) == F.col("_cat_cause"), "left")
    known = F.col("_cat_cause").isNotNull()
    defaults = {
        "label": title_words(F.col(cause_col)),
        "severity": F.lit(DEFAULT_SEVERITY),
        "priority": F.lit(DEFAULT_PRIORITY),
        "contact": F.lit(DEFAULT_CONTACT),
        "symptoms": F.array().cast("array<string>"),
        "actions": F.array(*[F.lit(a) for a in DEFAULT_ACTIONS]),
    }
    for c in DETAIL_COLUMNS:
        joined = joined.withColumn(prefix + c, F.when(known, F.col(f"_cat_{c}")).otherwise(defaults[c]))
    return joined.drop("_cat_cause", *[f"_cat_{c}" for c in DETAIL_COLUMNS])


def severity_of(df: DataFrame, catalog: DataFrame, cause_col: str, out_col: str = "severity") -> DataFrame:
    """Add the catalog severity of ``cause_col``, LOW when the cause is unknown."""
    cat = catalog.select(F.col("cause").alias("_sev_cause"), F.col("severity").alias("_sev"))
    joined = df.join(cat, F.col(cause_col) == F.col("_sev_cause"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_sev"), F.lit(DEFAULT_SEVERITY))).drop("_sev_cause", "_sev")
