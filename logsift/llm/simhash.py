"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints that differ in at most ``max_bits`` bits are found without comparing all
pairs. The 64 bits are cut into two more bands than may differ, so that two such
fingerprints agree in at least two whole bands; they meet under the key of those two bands.
Below a key, a table of Hamming distances to reference fingerprints (pivots) discards most
pairs: the distances of two close fingerprints to any pivot differ by no more than the two
differ themselves. Only the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from logsift.llm.components import connected_components, local_roots
from logsift.llm.storage import stored

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
PIVOTS = 16
CHUNK = 2048
ROWS_AT_ONCE = 50_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included, as an unsigned 64-bit integer.

    ASCII letters are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, n, HASHES_AT_ONCE):
        last = min(n, first + HASHES_AT_ONCE)
        begins, stops = starts[first:last].tolist(), ends[first + min(shingle_words, len(words)) - 1:][:last - first].tolist()
        shingles = [joined[a:b] for a, b in zip(begins, stops)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, last - first)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column | str, shingle_words: int) -> Column:
    """``fingerprint`` of a text column, as a signed long with the same bits."""
    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(text.as_py(), shingle_words) for text in texts], dtype=np.uint64)
        return pa.array(prints.view(np.int64))

    return simhash(text)


def _band_keys(max_bits: int) -> Column:
    """One key per pair of bands; fingerprints within ``max_bits`` share at least one."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    bands = list(zip(edges, edges[1:]))

    def part(band: tuple[int, int]) -> Column:
        return F.shiftrightunsigned("fingerprint", band[0]).bitwiseAND((1 << (band[1] - band[0])) - 1)

    return F.array(*[
        F.shiftleft(part(x), 40).bitwiseOR(F.shiftleft(part(y), 10)).bitwiseOR(F.lit(k))
        for k, (x, y) in enumerate(combinations(bands, 2))])


def close_pairs(key: np.ndarray, prints: np.ndarray, pivots: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs with equal ``key`` whose ``prints`` differ in at most ``max_bits`` bits."""
    table = np.bitwise_count(prints[:, None] ^ pivots[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], key))
    key, prints, table = key[order], prints[order], table[order]
    at, found = np.arange(len(key)), []
    for ahead in range(1, len(key)):
        at = at[at < len(key) - ahead]
        near = (key[at] == key[at + ahead]) & (table[at + ahead, 0] - table[at, 0] <= max_bits)
        at = at[near]  # sorted by the first pivot: whoever is too far now stays too far
        if not len(at):
            break
        kept = at[(np.abs(table[at + ahead, 1:] - table[at, 1:]) <= max_bits).all(axis=1)]
        kept = kept[np.bitwise_count(prints[kept] ^ prints[kept + ahead]) <= max_bits]
        found.append((order[kept], order[kept + ahead]))
    return (np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])) if found else (at[:0], at[:0])


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links a-b that join all distinct ``fingerprint`` values within ``max_bits`` bits of each other.

    A group of close fingerprints comes out as a tree, not as all its pairs. A key shared by
    more than CHUNK fingerprints is dealt out as pairs of chunks, so that no task gets all.
    """
    pivots = np.random.default_rng(HASH_SEED).integers(0, 1 << 64, PIVOTS, dtype=np.uint64)
    keyed = prints.select("fingerprint", F.explode(_band_keys(max_bits)).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    keyed = keyed.join(sizes, "key").withColumn("chunks", F.ceil(F.col("count") / CHUNK).cast("int"))
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    dealt = keyed.withColumn("chunk", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "fingerprint", F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("task"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(task: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            roots = local_roots(len(task), *close_pairs(task, values.view(np.uint64), pivots, max_bits))
            linked = np.flatnonzero(roots != np.arange(len(task)))
            return pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[roots[linked]])], names=["a", "b"])

        task = values = np.zeros(0, dtype=np.int64)
        for batch in batches:
            task = np.concatenate([task, batch.column("task").to_numpy()])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy()])
            if len(task) > ROWS_AT_ONCE:
                whole = int(np.searchsorted(task, task[-1]))
                yield links(task[:whole], values[:whole])
                task, values = task[whole:], values[whole:]
        yield links(task, values)

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(link, "a long, b long")


def group_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to a ``root`` that all fingerprints in reach of each other share."""
    distinct = prints.select("fingerprint").distinct()
    roots = connected_components(link_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint of every row, and the smallest doc_id among the documents in reach.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id. Documents are
    linked when their fingerprints differ in at most ``max_bits`` bits; empty and null texts
    have fingerprint zero and are linked like any other. Null doc_ids are passed over when
    the smallest is chosen.
    """
    prints = stored(docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fingerprint")), "fingerprints")
    groups = group_fingerprints(prints, max_bits)
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint")
    ids = first.groupBy("root").agg(F.min("first").alias("component_id")).join(groups, "root").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with all but one of each group of near duplicates removed.

    The one with the smallest doc_id stays (a null doc_id counts as the largest); of repeated
    rows one stays. Columns are those of ``docs``.
    """
    rows = stored(docs.select(F.struct("*").alias("document"), fingerprint_column("text", shingle_words).alias("fingerprint"),
                              F.monotonically_increasing_id().alias("row")), "fingerprinted")
    groups = group_fingerprints(rows, max_bits)
    order = F.struct(F.col("document.doc_id").isNull().alias("no_id"), F.col("document.doc_id").alias("doc_id"), "row")
    best = rows.groupBy("fingerprint").agg(F.min(order).alias("best")).join(groups, "fingerprint")
    kept = best.groupBy("root").agg(F.min("best").alias("best")).select(F.col("best.row").alias("row"))
    return rows.join(kept, "row", "left_semi").select("document.*")
