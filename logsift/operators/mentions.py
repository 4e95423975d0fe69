"""Which hosts and containers name one another in their log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.text import text_or_empty

NAME_PART = r"[\p{L}\p{N}_-]+"
NO_PART_BEFORE, NO_PART_AFTER = r"(?<![\p{L}\p{N}_-])", r"(?![\p{L}\p{N}_-])"


def _parts(text: Column) -> Column:
    """Distinct runs of letters, digits, underscores and hyphens; one empty run if there is none."""
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(f"({NAME_PART})"), F.lit(1)))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("")))


def mentioned_names(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Count, per ``source``, the lines whose ``log`` mentions each other ``name``.

    A name is mentioned where no letter, digit, underscore or hyphen touches it; case is ignored.
    ``names`` must be distinct and in lower case, and so must the sources.

    Every name is filed under its longest part. A line that mentions the name has that very part
    between the same borders, so lines meet names by an equality join on their parts, in one
    pass for any number of names. Only names of several parts, such as db.internal, are then searched for.
    """
    # A name without any part, such as "***", can be in any line.
    parts = F.array_sort(_parts(F.col("name")), lambda a, b: F.length(b) - F.length(a))
    filed = names.select("name", parts[0].alias("part"))
    text = F.lower(text_or_empty("log"))
    wanted = lines.select("source", text.alias("text"), F.explode(F.array_union(_parts(text), F.array(F.lit("")))).alias("part"))
    quoted = F.concat(F.lit(r"\Q"), F.replace("name", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    bordered = F.rlike("text", F.concat(F.lit(NO_PART_BEFORE), quoted, F.lit(NO_PART_AFTER)))
    found = (F.col("name") == F.col("part")) | (F.contains("text", "name") & bordered)
    return wanted.join(filed, "part").where((F.col("name") != F.col("source")) & found).groupBy(
        "source", F.col("name").alias("mentioned")).agg(F.count("*").alias("lines"))
