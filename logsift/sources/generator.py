"""Synthetic labelled logs from per-cause templates, generated in parallel from a seed.

Rows come from ``spark.range``; every random choice is a seeded hash of (seed, row id,
slot), so the same seed and size give the same rows on any cluster and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Templates per cause, in the order shares are given. Each placeholder is an inclusive
# integer range (lo, hi, zero-padded width) or a list of choices.
TEMPLATES = {
    "network_failure": [
        ("ERROR Connection timeout to 192.168.%s.%s:%s", [(1, 255, 0), (1, 255, 0), ["80", "443", "8080", "5432"]]),
        ("ERROR Network interface eth%s is down", [(0, 3, 0)]),
        ("WARNING Packet loss detected: %s%%", [(10, 100, 0)]),
    ],
    "memory_leak": [
        ("WARNING Memory usage at %s%% on node-%s", [(80, 99, 0), (1, 10, 3)]),
        ("CRITICAL Out of memory error on node-%s", [(1, 10, 3)]),
        ("WARNING Heap size exceeds %sMB", [(4000, 8000, 0)]),
    ],
    "disk_full": [
        ("CRITICAL Disk space low on /var: %s%% used", [(90, 99, 0)]),
    ],
    "authentication_error": [
        ("ERROR Authentication failed for user %s", [["admin", "webapp", "db_user"]]),
    ],
    "resource_exhaustion": [
        ("ERROR Thread pool exhausted, %s tasks pending", [(100, 1000, 0)]),
    ],
}
DEFAULT_SEED = 42


def _uniform(seed: int, slot: int, n: int) -> Column:
    """A seeded integer in [0, n) for this row and slot."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("row_id"), F.lit(slot)), F.lit(n)).cast("int")


def _fill(seed: int, slot_base: int, placeholders) -> list[Column]:
    values = []
    for k, spec in enumerate(placeholders):
        slot = slot_base + k
        if isinstance(spec, list):
            values.append(F.element_at(F.array(*[F.lit(c) for c in spec]), _uniform(seed, slot, len(spec)) + 1))
        else:
            lo, hi, width = spec
            number = _uniform(seed, slot, hi - lo + 1) + F.lit(lo)
            values.append(F.lpad(number.cast("string"), width, "0") if width else number.cast("string"))
    return values


def _log_for(cause: str, seed: int) -> Column:
    templates = TEMPLATES[cause]
    which = _uniform(seed, 1, len(templates))
    out = None
    for t, (fmt, placeholders) in enumerate(templates):
        text = F.format_string(fmt, *_fill(seed, 10 + 10 * t, placeholders)) if placeholders else F.lit(fmt)
        out = F.when(which == F.lit(t), text) if out is None else out.when(which == F.lit(t), text)
    return out


def generate_labelled_logs(spark: SparkSession, n: int, seed: int = DEFAULT_SEED,
                           shares: dict[str, float] | None = None, partitions: int | None = None) -> DataFrame:
    """``row_id, log, label``: each cause gets floor(n * share) rows, the shortfall drawn uniformly.

    Default shares are equal over the template causes. Shares above 1 in total give more
    than n rows, as the per-cause counts are honoured first.
    """
    causes = list(TEMPLATES)
    shares = shares or {c: 1.0 / len(causes) for c in causes}
    counts = [(c, int(n * shares[c])) for c in causes if c in shares]
    fixed = sum(k for _, k in counts)
    total = max(n, fixed)
    rows = spark.range(0, total, numPartitions=partitions) if partitions else spark.range(0, total)
    rows = rows.withColumnRenamed("id", "row_id")
    label = None
    start = 0
    for cause, k in counts:
        cond = (F.col("row_id") >= F.lit(start)) & (F.col("row_id") < F.lit(start + k))
        label = F.when(cond, F.lit(cause)) if label is None else label.when(cond, F.lit(cause))
        start += k
    drawn = F.element_at(F.array(*[F.lit(c) for c in causes]), _uniform(seed, 0, len(causes)) + 1)
    label = drawn if label is None else label.otherwise(drawn)
    labelled = rows.withColumn("label", label)
    log = None
    for cause in causes:
        text = _log_for(cause, seed)
        cond = F.col("label") == F.lit(cause)
        log = F.when(cond, text) if log is None else log.when(cond, text)
    return labelled.select("row_id", log.alias("log"), "label")
