"""Token alignment against whole texts aligned pair by pair. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logsift.llm import alignment

TEXTS = [
    "the cat sat", "  two  spaces \n\n here \t\n x ", None, "", " ", " \n", "a\0b \x01 c", "▁x no", "ﬁ ½ é<|endoftext|> </s> <0x41>", "end  ", "x  ", "x",
    "a  b   c　 d\n  e", "word " * 600, "naïve Straße 12345 don't we'll", "汉字没有空格" * 50, "the cat sat on the mat", "\r\n\r\n  \r\n", "🙂" * 9 + " 🙂",
] * 2 + ["the cat sat"] * 30


def plain_measures() -> list[tuple]:
    """Every pair of tokens of each text is compared."""
    files = alignment.default_tokenizers()
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    alphabet = alignment.byte_alphabet()

    def spans(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
        ends = [sum(len(t) for _, t in tokens[:i + 1]) for i in range(len(tokens))]
        return [(i, end - len(t), end) for (i, t), end in zip(tokens, ends)]

    aligned: dict[str, tuple] = {}
    for text in {t for t in TEXTS if t}:
        encoded = a.encode(" " + text, add_special_tokens=False)
        in_a = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
        in_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        if any(b"".join(t for _, t in tokens) != f" {text}".encode() for tokens in (in_a, in_b)):
            continue
        in_a, in_b = spans(in_a), spans(in_b)
        links = [(i, j) for i, s, e in in_a for j, t, f in in_b if s < f and t < e]
        both = sorted({e for *_, e in in_a} & {e for *_, e in in_b})
        groups = ["|".join(",".join(str(i) for i, _, e in tokens if low < e <= high) for tokens in (in_a, in_b))
                  for low, high in zip([0, *both], both)]
        aligned[text] = len(in_a), len(in_b), len(both), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
    totals = Counter(link for t in TEXTS if t in aligned for link in aligned[t][3])
    highest: dict[int, int] = {}
    for (_, j), n in totals.items():
        highest[j] = max(n, highest.get(j, 0))
    out = []
    for i, text in enumerate(TEXTS):
        if text in aligned:
            *sizes, links, groups = aligned[text]
            out.append((i, *sizes, len(links), sum(totals[n] == highest[n[1]] for n in links), sum(totals[n] for n in links), groups))
        else:
            out.append((i, 0, 0, 0, 0, 0, 0, ""))
    return out


@pytest.mark.parametrize("slice_chars", [50, 6_000_000])
def test_equals_plain_alignment(spark, slice_chars):
    """Clashing column names and the size of the slices change nothing."""
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], "doc_id long, text string, slice string, text_key string")
    found = alignment.align_documents(docs.repartition(3), alignment.default_tokenizers(), slice_chars)
    assert sorted(map(tuple, found.collect())) == plain_measures()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(docs, alignment.default_tokenizers()).count() == 0
