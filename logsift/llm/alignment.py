"""How the tokens of two vocabularies lie over one another, and which token pairs belong together.

Two tokenizers cut a text at different places. Where both cut at the same byte, a group of
tokens of one stands for a group of the other; tokens whose bytes overlap are linked. The
number of links that a pair of ids has over all documents tells how well the two match.

Copies of a text are aligned once, with their number as weight. A slice of texts in turn
aligns every distinct word once: neither tokenizer joins bytes across the start of a word
behind a space.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.storage import stored

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPECIAL_TOKENS = ("<|endoftext|>",)
# How a byte-level vocabulary divides a text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_CHARS = 6_000_000
WORDS_PER_CALL = 4_000
WORD_START = re.compile(r"(?<=[^ ])(?= \S)")
A_BITS = 32
WIDTH = 6
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
SIZES = MEASURES[:4]
SLICE_SCHEMA = pa.schema([
    ("slice", pa.binary()), ("text_key", pa.binary()), *((name, pa.int64()) for name in SIZES), ("groups_sha256", pa.string()),
    ("words", pa.binary()), ("links", pa.binary()), ("links_per_word", pa.binary()), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
])
SLICE_COLUMNS = (f"slice binary, text_key binary, {', '.join(f'{name} long' for name in SIZES)}, groups_sha256 string, "
                 "words binary, links binary, links_per_word binary, pairs array<long>, counts array<long>")
TEXT_SCHEMA = f"text_key binary, {', '.join(f'{name} long' for name in MEASURES)}, groups_sha256 string"


def default_tokenizers() -> tuple[str, str]:
    """Paths of the two vocabularies in the folder that TOKENIZER_DIR names on every machine."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER))


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible ones themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}


class TokenPair:
    """Encodes words with a byte-level vocabulary (a) and a piece vocabulary with byte fallback (b)."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        alphabet, vocabulary = byte_alphabet(), Tokenizer.from_file(byte_file).get_vocab(with_added_tokens=False)
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in vocabulary.items() if token not in SPECIAL_TOKENS}
        self.a = Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.sizes_a[list(ranks.values())] = list(map(len, ranks))
        self.sizes_b = np.array([len(b) for b in self.bytes_b])

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of a, all ids of b, and the bytes of each word, or 0 if its tokens don't spell it (it then has none).

        Every word begins with the space before it. Several are encoded as one text if their
        ends can't run into one another; if some are not spelled out, halves are tried.
        """
        text = "".join(words)
        b = self.b.encode(text[1:], num_threads=1)
        if b"".join(map(self.bytes_b.__getitem__, b)) == text.encode():  # the other vocabulary spells all bytes
            a = self.a.encode_ordinary(text)
            return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64), np.array([len(w.encode()) for w in words])
        if len(words) == 1:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
        half = len(words) // 2
        return tuple(map(np.concatenate, zip(self.encode(words[:half]), self.encode(words[half:]))))

    def encode_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``encode``, for words of any form in order: those with space at their ends are encoded alone."""
        parts, first = [], 0
        for i, word in enumerate(words):
            alone = word[1:2].isspace() or word[-1].isspace()
            if alone or i - first == WORDS_PER_CALL:
                parts += [self.encode(words[first:i])] if i > first else []
                first = i
            if alone:
                parts.append(self.encode([word]))
                first = i + 1
        parts += [self.encode(words[first:])] if first < len(words) else []
        return tuple(map(np.concatenate, zip(*parts)))


@cache
def token_pair(byte_file: str, piece_file: str) -> TokenPair:
    """Both vocabularies, loaded once in each Python worker."""
    return TokenPair(byte_file, piece_file)


def _sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, exact for whole numbers."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(lengths)])])


def _spell_groups(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Ids of all groups as ``a1,a2|b1;``, and where the text of each group ends.

    Digits are laid out in rows of equal width, one per id, and the blanks between them removed.
    """
    n_a, n_b = np.bincount(group_a), np.bincount(group_b)
    digits = np.empty((len(a) + len(b), WIDTH), dtype=np.uint8)
    place_a = np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]
    place_b = np.arange(len(b)) + np.cumsum(n_a)[group_b]
    digits[place_a], digits[place_b] = _digits()[a], _digits()[b]
    digits[place_a[np.cumsum(n_a) - 1], -1], digits[place_b[np.cumsum(n_b) - 1], -1] = ord("|"), ord(";")
    lengths = np.cumsum((digits != ord(" ")).sum(axis=1))
    return digits.tobytes().translate(None, b" "), lengths[np.cumsum(n_a + n_b) - 1]


@cache
def _digits() -> np.ndarray:
    """Decimal digits of every id, right-aligned before a comma."""
    return np.frombuffer("".join(f"{i:{WIDTH - 1}}," for i in range(1 << 16)).encode(), dtype=np.uint8).reshape(-1, WIDTH)


def align_slice(texts: list[str], keys: list[bytes], copies: np.ndarray, tokens: TokenPair) -> pa.RecordBatch:
    """Align a slice of distinct texts: a row per text, with the distinct word at each of its places, and a row on those words.

    That last row holds, for each distinct word, the place in ``pairs`` of each of its links.
    The key of the first text names the slice.
    """
    known: defaultdict[str, int] = defaultdict(count().__next__)
    places = [np.array([known[word] for word in WORD_START.split(" " + text)], dtype=np.int32) for text in texts]
    a, b, sizes = tokens.encode_all(list(known))
    ends_a, ends_b, word_ends = np.cumsum(tokens.sizes_a[a]), np.cumsum(tokens.sizes_b[b]), np.cumsum(sizes)
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    twice = ends[1:] == ends[:-1]
    cuts, shared = np.delete(ends, np.flatnonzero(twice)), ends[1:][twice]
    linked = (b[np.searchsorted(ends_b, cuts)] << A_BITS) | a[np.searchsorted(ends_a, cuts)]
    up_to = np.stack([np.searchsorted(e, word_ends, side="right") for e in (ends_a, ends_b, shared, cuts)])
    per_word = np.diff(up_to, axis=1, prepend=0)

    spelled, group_ends = _spell_groups(a, b, np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b))
    ends = np.concatenate([[0], group_ends])[up_to[2]].tolist()
    spelled = [spelled[i:j] for i, j in zip([0, *ends], ends)]

    n_words, words = np.array([len(p) for p in places]), np.concatenate(places)
    whole = _sum_runs((sizes == 0)[words], n_words) == 0
    per_text = np.stack([_sum_runs(n[words], n_words) for n in per_word]) * whole
    uses = np.bincount(words, weights=np.repeat(copies * whole, n_words), minlength=len(known)).astype(np.int64)
    pairs, at = np.unique(linked, return_inverse=True)
    counts = np.bincount(at, weights=np.repeat(uses, per_word[3]), minlength=len(pairs)).astype(np.int64)
    hashes = [hashlib.sha256(b"".join(map(spelled.__getitem__, p.tolist()))[:-1]).hexdigest() if w else "" for p, w in zip(places, whole)]
    on_texts = [keys, *per_text.astype(np.int64).tolist(), hashes, [p.tobytes() for p in places]]
    on_words = [at.astype(np.int32).tobytes(), per_word[3].astype(np.int64).tobytes(), pairs, counts]
    columns = [[keys[0]] * (len(keys) + 1), *([*column, None] for column in on_texts), *([None] * len(keys) + [value] for value in on_words)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SLICE_SCHEMA.types)], schema=SLICE_SCHEMA)


def _slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``limit`` characters together, or of one longer text."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield first, stop
        first = stop


def align_distinct(distinct: DataFrame, tokenizers: tuple[str, str], slice_chars: int) -> DataFrame:
    """Slices of aligned texts, from distinct texts with a ``text_key`` and their number of ``copies``."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_pair(*tokenizers)
        for batch in batches:
            for first, stop in _slices(batch.column("size").to_numpy(), slice_chars):
                part = batch.slice(first, stop - first)
                yield align_slice(part.column("text").to_pylist(), part.column("text_key").to_pylist(),
                                  part.column("copies").to_numpy(), tokens)

    return distinct.select("text", "text_key", "copies", F.length("text").alias("size")).mapInArrow(align, SLICE_COLUMNS)


def _measure_slice(rows: pa.Table, judged: pa.Table) -> pa.Table:
    """Measures of each text of one slice, from what is known of its pairs."""
    on_words, on_texts = rows.filter(pc.field("text_key").is_null()), rows.filter(pc.field("text_key").is_valid())
    links = np.frombuffer(on_words.column("links")[0].as_py(), dtype=np.int32)
    per_word = np.frombuffer(on_words.column("links_per_word")[0].as_py(), dtype=np.int64)
    places = [np.frombuffer(p, dtype=np.int32) for p in on_texts.column("words").to_pylist()]
    words, n_words = np.concatenate(places), np.array([len(p) for p in places])
    order = np.argsort(judged.column("at").to_numpy())
    aligned = on_texts.column("n_a").to_numpy() > 0
    sums = [_sum_runs(_sum_runs(judged.column(name).to_numpy()[order][links], per_word)[words], n_words) * aligned for name in ("best", "total")]
    return pa.table([*on_texts.select(["text_key", *SIZES]).columns, *map(pa.array, sums), on_texts.column("groups_sha256")],
                    names=["text_key", *MEASURES, "groups_sha256"])


def align_documents(docs: DataFrame, tokenizers: tuple[str, str], slice_chars: int = SLICE_CHARS) -> DataFrame:
    """Align the tokens of two vocabularies in every document.

    Takes doc_id and text; returns one row per input row: doc_id, n_a and n_b (tokens), n_groups
    (stretches between places where both cut), n_links (overlapping tokens), n_best (links
    between a token of b and its most frequent partner over all documents), count_sum (over the links: how many
    links all documents have between the same two ids) and groups_sha256 (of the groups' ids).
    A text that is null or empty, or that one of the vocabularies can't spell, has zeros and ''.
    Equal texts are shuffled together and aligned once. Each slice of texts asks for the totals
    of its own pairs of ids, so no table of all pairs has to fit anywhere.
    """
    filled = F.coalesce(F.col("text") != "", F.lit(False))
    distinct = docs.where(filled).groupBy("text").agg(F.count("*").alias("copies")).withColumn("text_key", _text_key())
    slices = stored(align_distinct(distinct, tokenizers, slice_chars), "aligned-texts")

    pairs = slices.where("text_key IS NULL").select("slice", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "p")).select(
        "slice", "at", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("count"))
    totals = pairs.groupBy("pair").agg(F.sum("count").alias("total")).withColumn("b", F.shiftright("pair", A_BITS))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))  # one row per id of the vocabulary
    judged = totals.join(F.broadcast(highest), "b").select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    asked = pairs.join(judged, "pair").select(F.col("slice").alias("asking"), "at", "best", "total")
    measured = slices.drop("pairs", "counts").groupBy("slice").cogroup(asked.groupBy("asking")).applyInArrow(_measure_slice, TEXT_SCHEMA)

    found = docs.where(filled).select("doc_id", _text_key().alias("text_key")).join(measured, "text_key").drop("text_key")
    none = docs.where(~filled).select("doc_id", *(F.lit(0).cast("long").alias(name) for name in MEASURES), F.lit("").alias("groups_sha256"))
    return found.union(none)


def _text_key():
    """A key that stands for a whole text in joins."""
    return F.unhex(F.sha2(F.col("text").cast("binary"), 256))
