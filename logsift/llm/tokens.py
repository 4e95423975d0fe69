"""Token ids of whole texts, encoded in Arrow batches inside Spark's Python workers."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"
ID_BYTES = 4
SEPARATOR = "\x01"
WORDS_PER_CALL = 4_000
SLICE_BYTES = 16_000_000
KNOWN_WORDS = 400_000
KNOWN_BYTES = 32
SPECIAL_TOKEN = "<|"
WORD_END = "</w>"
LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"


def default_tokenizer() -> str:
    """Path of the word-level vocabulary in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TextEncoder:
    """Encodes texts to token ids with a vocabulary that drops white space.

    Such a vocabulary never joins characters across a space, so the ids of a text are the
    ids of its space-separated words in a row. Each slice of texts therefore encodes every
    distinct word once and copies the ids to where the word stands, which in running text
    saves most of the tokenizer's work. Words that a slice repeats are remembered with their ids
    for the slices after it, up to KNOWN_WORDS of at most KNOWN_BYTES. The vocabulary is in lower case and splits a word
    from the full stop or comma behind it, so both are done beforehand to have fewer
    distinct words; the ids stay the same.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.separator = self._encode(SEPARATOR)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_list(pa.uint32()))

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_words``, faster, for words of letters: only their last id ends a word."""
        ids = self._encode(" ".join(words))
        ends = np.flatnonzero(self.ends_word[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) else self._encode_words(words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        if len(self.separator) == 1:
            ids = self._encode(f" {SEPARATOR} ".join([*words, ""]))
            ends = np.flatnonzero(ids == self.separator[0])
            if len(ends) == len(words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        parts = [self._encode(word) for word in words]  # a word holds the separator itself
        return np.concatenate(parts), np.array([len(p) for p in parts])

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of ``texts`` in order: all ids in a row, and how many each text has.

        A null text encodes as an empty one.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
            yield self._encode_slice(texts.slice(start, stop - start))
            start = stop

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.replace_substring(texts, "\n", " ")
        texts = pc.if_else(pc.match_substring(texts, SPECIAL_TOKEN), texts, pc.ascii_lower(texts))
        lists = pc.split_pattern(pc.replace_substring_regex(texts, f"([{LATIN_LETTERS}])([.,] )", r"\1 \2"), " ")
        words = lists.flatten().dictionary_encode()
        table, places = self._ids_of(words.dictionary, np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary)) > 1)
        codes = places[words.indices.to_numpy()]
        ids = table.take(pa.array(codes)).flatten().to_numpy()
        lengths = np.diff(table.offsets.to_numpy())
        ends = np.concatenate([[0], np.cumsum(lengths[codes])])
        per_text = np.diff(ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()])
        return ids, per_text

    def _ids_of(self, words: pa.Array, repeated: np.ndarray) -> tuple[pa.LargeListArray, np.ndarray]:
        """Lists of ids, and where among them those of each of the distinct ``words`` are.

        Words that are new are encoded, and remembered if ``repeated``.
        """
        places = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(places < 0)
        plain = pc.utf8_is_alpha(words.take(pa.array(new))).to_numpy(zero_copy_only=False)
        new, n = np.concatenate([new[plain], new[~plain]]), int(plain.sum())
        places[new] = len(self.known) + np.arange(len(new))
        distinct = words.take(pa.array(new))
        texts = distinct.to_pylist()
        coded = [encode(texts[i:min(stop, i + WORDS_PER_CALL)])
                 for encode, first, stop in ((self._encode_letters, 0, n), (self._encode_words, n, len(texts)))
                 for i in range(first, stop, WORDS_PER_CALL)]
        ids = np.concatenate([np.empty(0, np.uint32), *(i for i, _ in coded)])
        ends = np.cumsum(np.concatenate([[0], *(n for _, n in coded)]))
        found = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(ids))
        table = pa.concat_arrays([self.known_ids, found])
        short = pc.binary_length(distinct).to_numpy() <= KNOWN_BYTES
        kept = pa.array(np.flatnonzero(repeated[new] & short)[:KNOWN_WORDS - len(self.known)])
        if len(kept):
            self.known = pa.concat_arrays([self.known, distinct.take(kept)])
            self.known_ids = pa.concat_arrays([self.known_ids, found.take(kept)])
        return table, places


@cache
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of a vocabulary, loaded once in each Python worker."""
    return TextEncoder(tokenizer_file)
