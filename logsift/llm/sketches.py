"""Document sketches that keep every shingle hash below a fixed fraction of all hashes.

A sketch kept by a threshold grows with its document, so the sketches of a short text and
of a long one are samples of the same kind and show how far one contains the other. The
sketch of a union is the union of the sketches. Texts with few hashes below the threshold
also keep their smallest others, up to MIN_HASHES, and so very short texts keep all.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_FRACTION = 1 / 16
MIN_HASHES = 32
LONGEST_WORD = 24
LEAST, GREATEST = -(1 << 63), (1 << 63) - 1
THRESHOLD = LEAST + int(KEPT_FRACTION * (1 << 64))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def sketch(text: Column) -> Column:
    """Sorted distinct hashes that stand for ``text``; a null or blank text has none.

    Shingles are of lower-cased words between white space; a text with fewer words than a
    shingle is a single one. What is longer than LONGEST_WORD characters is no word but text written
    without spaces, such as Chinese: each of its characters counts as a word.
    """
    spaced = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def is_word(part: Column) -> Column:
        return F.length(part) <= LONGEST_WORD

    words = _let(spaced, lambda parts: F.when(F.forall(parts, is_word), parts).otherwise(
        F.flatten(F.transform(parts, lambda part: F.when(is_word(part), F.array(part)).otherwise(F.split(part, ""))))))

    def hashes(word: Column) -> Column:
        shingles = F.transform(word, lambda h, i: F.xxhash64(h, *[F.get(word, i + k) for k in range(1, SHINGLE_WORDS)]))
        return F.slice(shingles, 1, F.greatest(F.size(word) - (SHINGLE_WORDS - 1), F.lit(1)))

    def keep(every: Column) -> Column:
        low = F.array_distinct(F.filter(every, lambda h: h < THRESHOLD))
        return _let(low, lambda few: F.when(F.size(few) >= MIN_HASHES, F.array_sort(few)).otherwise(
            F.slice(F.array_sort(F.array_distinct(every)), 1, MIN_HASHES)))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda word: _let(hashes(word), keep))


def merge(a: Column, b: Column) -> Column:
    """The sketch of both texts together."""
    return _let(F.array_sort(F.array_union(a, b)), lambda both: F.slice(
        both, 1, F.greatest(F.size(F.filter(both, lambda h: h < THRESHOLD)), F.lit(MIN_HASHES))))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has too, from 0 to 1.

    Two texts without words are alike; one without words is unlike any other.
    """
    def complete_below(s: Column) -> Column:
        return F.when(F.size(s) < MIN_HASHES, F.lit(GREATEST)).otherwise(F.greatest(F.array_max(s), F.lit(THRESHOLD)))

    def compare(bound: Column) -> Column:
        smaller = F.least(*[F.size(F.filter(s, lambda h: h <= bound)) for s in (a, b)])
        shared = F.size(F.filter(F.array_intersect(a, b), lambda h: h <= bound))
        return F.when(smaller > 0, shared / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))

    return _let(F.least(complete_below(a), complete_below(b)), compare)


def sketch_text(s: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits per hash."""
    return F.lower(F.array_join(F.transform(s, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the following row by doc_id (a long); after the last comes the first.

    The rows are dealt out in ranges of doc_id of about equal size. The first document of a
    range is also sent to the end of the range before, so no range needs to see another.
    Rows without a doc_id come first; rows that share one are in order of their text.
    """
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(LEAST))
    least, cuts = docs.agg(F.min(key), F.percentile_approx(key, [k / ranges for k in range(1, ranges)], 20 * ranges)).first()
    cuts = sorted({LEAST if least is None else least, *(cuts or [])})
    step = math.isqrt(len(cuts)) + 1
    groups = [cuts[k:k + step] for k in range(0, len(cuts), step)]

    def up_to(starts: Column) -> Column:
        return F.size(F.filter(starts, lambda start: start <= key))

    group = up_to(F.lit([g[0] for g in groups]))
    own = (group - 1) * step + up_to(F.element_at(F.array(*[F.lit(g) for g in groups]), group))
    before = F.when(F.col("range") == 1, len(cuts)).otherwise(F.col("range") - 1)
    places = F.when(F.array_contains(F.lit(cuts), key), F.array(
        F.struct(F.lit(False).alias("guest"), F.col("range")), F.struct(F.lit(True).alias("guest"), before.alias("range"))
    )).otherwise(F.array(F.struct(F.lit(False).alias("guest"), F.col("range"))))
    dealt = docs.withColumn("range", own).withColumn("place", F.explode(places))
    order = Window.partitionBy("place.range").orderBy("place.guest", "doc_id", "text")
    return dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("not place.guest").drop("range", "place")


def edit_with_next(docs: DataFrame) -> DataFrame:
    """Sketch every text, and the text with its last quarter replaced by the start of the next one's.

    Returns doc_id, text, edited, and the sketches ``own``, ``edited_sketch`` and ``next_own``.
    A null text counts as an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("next_text", F.lit(1), quarter))
    return with_next(texts.withColumn("own", sketch(F.col("text"))), ["text", "own"]).withColumn(
        "edited", edited).withColumn("edited_sketch", sketch(F.col("edited"))).drop("next_text")
