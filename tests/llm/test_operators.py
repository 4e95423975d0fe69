"""Training-data operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import time
import timeit
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logsift.llm import components, embeddings, measures, mixing, packing, quality, range_coder, simhash, site_style, sketches, token_files, toxicity, url_filter
from logsift.llm.tokens import TextEncoder, default_tokenizer

WORDS = "river stone cloud market garden letter window engine winter silver bridge candle forest pocket travel".split()
CLASHING = ("fingerprint", "row", "size", "position", "label", "score", "document", "root", "range", "features", "sequence_id")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * (rng.random() < 0.5) for _ in range(words))


def rows(n: int = 60) -> list[tuple]:
    rng = random.Random(4)
    texts = [sentence(rng, rng.randrange(1, 120)) for _ in range(n)]
    texts[10] = texts[11] = texts[12]
    texts[13] = texts[12] + " ending"
    texts[20], texts[21], texts[22], texts[23] = None, "", " \n\t ", "word " * 30_000
    texts[24] = "İstanbul's <|endoftext|> 𝄞 é\x01,"
    out = [(i, t, "en", None if i % 7 == 0 else f"src{i % 3}", None, *["x"] * len(CLASHING)) for i, t in enumerate(texts)]
    return [*out, out[5], out[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def expected_ids(end: int) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, end], dtype="<u4") for r in rows()}


@pytest.mark.parametrize("ids", [[], [5], [0] * 3000, list(range(1500)), [2**20, 1], [1, 2, 3] * 2000])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, dtype=np.uint32)
    assert np.array_equal(range_coder.decode(range_coder.encode(ids), len(ids)), ids)


def test_range_coder_learns_repetition():
    ids = np.tile(np.random.default_rng(0).integers(0, 40_000, 2_000), 50).astype(np.uint32)
    assert len(range_coder.encode(ids)) < len(ids)


def test_token_files_round_trip(spark, docs, empty, scratch):
    token_files.write_token_files(docs, scratch + "/a", default_tokenizer(), end_id=1)
    read = token_files.read_token_files(spark, scratch + "/a").orderBy("start").collect()
    wanted, start = expected_ids(1), 0
    assert [r.doc_id for r in read] == sorted(r[0] for r in rows())
    for r in read:
        assert (r.start, bytes(r.ids)) == (start, wanted[r.doc_id].tobytes())
        start += len(r.ids) // 4
    token_files.write_token_files(empty, scratch + "/b", default_tokenizer(), end_id=1)
    assert token_files.read_token_files(spark, scratch + "/b").count() == 0


def test_damaged_block_is_an_error(spark, docs, scratch):
    token_files.write_token_files(docs, scratch + "/a", default_tokenizer(), end_id=1)
    spark.read.parquet(scratch + "/a").selectExpr("* except (checksum)", "checksum + 1 as checksum").select(
        "shard", "shard_start", "n_ids", "doc_ids", "lengths", "checksum", "coded").write.parquet(scratch + "/b")
    with pytest.raises(Exception, match="damaged block"):
        token_files.read_token_files(spark, scratch + "/b").collect()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(3, 3)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in (7, *range(20, 60))}


def test_simhash_groups_equal_brute_force(docs, empty):
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    prints = {r[0]: simhash.fingerprint(r[1], 4) for r in rows()}
    ids = sorted(prints)
    near = [(a, b) for a, b in itertools.combinations(ids, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    roots = components.local_roots(len(ids), *(np.array(side, dtype=int) for side in zip(*near)))
    assert found == {(i, f"{prints[i]:016x}"): roots[i] for i in ids}
    assert prints[20] == prints[21] == prints[22] == 0
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots.tolist()))
    assert simhash.near_duplicates(empty).count() == simhash.keep_one_per_group(empty).count() == 0


def test_close_pairs_of_a_large_group():
    rng = np.random.default_rng(2)
    prints = np.uint64(12345) ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
    prints = np.unique(np.concatenate([prints, rng.integers(0, 1 << 64, 100, dtype=np.uint64)]))
    a, b = simhash.close_pairs(np.zeros(len(prints)), prints, rng.integers(0, 1 << 64, 8, dtype=np.uint64), 4)
    i, j = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4, 1))
    assert {tuple(sorted(x)) for x in zip(a.tolist(), b.tolist())} == set(zip(i.tolist(), j.tolist()))


def test_mix_keeps_every_source_within_a_block_of_its_weight(docs, empty):
    weights = {"a": 5.0, "b": 2.0, "c": 1.0}
    order = {at: source for source, _, positions in mixing.plan_mix({"a": 5_000, "b": 5_000, "c": 5_000}, weights) for at in positions}
    assert sorted(order) == list(range(15_000))
    given = dict.fromkeys(weights, 0)
    for t in range(7_000):
        given[order[t]] += 1
        assert all(abs(given[s] - (t + 1) * w / 8) < 1 for s, w in weights.items())
    placed = mixing.mix(docs, block_chars=500).collect()
    assert sorted(r.document.doc_id for r in placed) == sorted(r[0] for r in rows())
    assert len({(r.source, r.block) for r in placed}) == len({r.position for r in placed})
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == len(rows())
    assert mixing.mixed_documents(empty).count() == 0


@pytest.mark.parametrize("blocks, weights", [
    ([20_000] + [2_000] * 19, [10.0] + [1.0] * 19),
    ([30_000, 9_000, 40, 3], [1.0, 0.3 ** 0.5, 0.0001, 1e-9]),
    ([700, 1, 5_000, 900, 12_000], [700 ** 0.5, 1.0, 5_000 ** 0.5, 900 ** 0.5, 12_000 ** 0.5]),
])
def test_long_mix_stays_within_a_block_of_any_weights(blocks, weights):
    blocks, weights = np.array(blocks), np.array(weights)
    order = np.full(blocks.sum(), -1)
    for source, part, positions in mixing.plan_mix({f"{k:02}": int(n) for k, n in enumerate(blocks)}, {f"{k:02}": w for k, w in enumerate(weights)}):
        assert list(positions) == sorted(positions) and (order[positions] == -1).all()
        order[positions] = int(source)
    given = np.cumsum(order[:, None] == np.arange(len(blocks)), axis=0)
    assert (given[-1] == blocks).all()
    ends = np.sort(np.append(blocks / weights, 0))  # all sources flow at once, until each has run out
    flown = np.minimum(ends[:, None] * weights, blocks)
    due = np.stack([np.interp(np.arange(1, len(order) + 1), flown.sum(axis=1), flow) for flow in flown.T], axis=1)
    assert np.abs(given - due).max() < 1 + 1e-6


def test_sketches_find_edits(docs, empty, spark):
    found = sketches.edit_with_next(docs).select(
        "doc_id", "text", "edited", "own", sketches.containment(sketches.F.col("own"), sketches.F.col("edited_sketch")).alias("near")).collect()
    ordered = sorted(((r[0], r[1] or "") for r in rows()))
    following = {k: v for (k, _), (_, v) in zip(ordered, ordered[1:] + ordered[:1])}
    for r in found:
        quarter = len(r.text) // 4
        if r.doc_id != 5:  # repeated rows follow themselves
            wanted = r.text[:len(r.text) - quarter] + following[r.doc_id][:quarter]
            assert hashlib.sha256(r.edited.encode()).digest() == hashlib.sha256(wanted.encode()).digest()
        assert 0 <= r.near <= 1 and (len(r.text.split()) < 40 or r.near > 0.4)
    sketch = {r.doc_id: r.own for r in found}
    assert sketch[10] == sketch[12] and sketch[20] == sketch[21] == sketch[22] == []
    assert sketches.edit_with_next(empty).count() == 0


def test_sketches_of_texts_without_spaces(spark):
    """The texts are random Chinese characters, made up for the test."""
    draw = random.Random(3)
    texts = ["".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(4000)) for _ in range(20)]
    found = sketches.edit_with_next(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    col = sketches.F.col
    near = found.select(sketches.containment(col("own"), col("edited_sketch")), sketches.containment(col("own"), col("next_own"))).collect()
    assert abs(np.mean([r[0] for r in near]) - 0.75) < 0.03 and all(0.5 < r[0] < 0.95 and r[1] == 0 for r in near)


def test_containment_estimates_the_share_of_common_shingles(docs):
    def shingles(text: str) -> set[tuple]:
        words = text.lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    col = sketches.F.col
    found = sketches.edit_with_next(docs).select("text", "edited", sketches.containment(col("own"), col("edited_sketch")).alias("near")).collect()
    for r in found:
        a, b = shingles(r.text), shingles(r.edited)
        exact = len(a & b) / min(len(a), len(b)) if a and b else float(len(a) == len(b))
        assert r.near == exact if max(len(a), len(b)) <= sketches.MIN_HASHES else abs(r.near - exact) < 0.3


def test_merged_sketch_is_the_sketch_of_the_union(spark):
    rng = random.Random(1)
    a, b = sentence(rng, 900), sentence(rng, 700)
    col = sketches.F.col
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        sketches.merge(sketches.sketch(col("a")), sketches.sketch(col("b"))).alias("merged"),
        sketches.sketch(col("a")).alias("a"), sketches.sketch(col("b")).alias("b")).first()
    assert row.merged == sorted({*row.a, *row.b})


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(260, 16))
    vectors = np.concatenate([base, base[:60] + 0.05 * rng.normal(size=(60, 16)), base[:5], 2 * base[5:9]])
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    n = len(table)
    odd = [(n, None), (n + 1, [0.0] * 16), (n + 2, [None] + [1.0] * 15), (n + 3, [float("nan")] * 16), (n + 4, [float("inf")] + [1.0] * 15)]
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = np.nonzero(unit @ unit.T >= 0.95)
    roots = components.local_roots(n, a, b)
    assert [found[i].n_links for i in range(n)] == (np.bincount(a) - 1).tolist()
    assert [found[i].component_id for i in range(n)] == roots.tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("length, spread", [(8, 0.09), (24, 0.05)])
def test_embedding_links_across_many_cells_equal_brute_force(spark, length, spread):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(1_500, length))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = np.repeat(centres, 4, axis=0) + spread * rng.normal(size=(6_000, length))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.near_duplicates(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = np.nonzero(unit @ unit.T >= 0.95)
    assert [found[i].n_links for i in range(6_000)] == (np.bincount(a) - 1).tolist()
    assert [found[i].component_id for i in range(6_000)] == components.local_roots(6_000, a, b).tolist()


def test_words_that_repeat_are_encoded_once(monkeypatch):
    encoder, sent = TextEncoder(default_tokenizer()), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda text: sent.append(text) or encode(text))
    texts = ["river stone x-ray river stone x-ray", None, "", "stone lantern river x-ray élan"]
    whole = [encode(text or "").tolist() for text in texts]
    for _ in range(3):
        (ids, counts), = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == whole
    assert sum("river" in text for text in sent) == sum("x-ray" in text for text in sent) == 1
    assert len(encoder.known) == len(encoder.known_ids)


def made_up_block(rng: np.random.Generator, number: int, size: int = 2_000, length: int = 64) -> dict[str, pa.Scalar]:
    items = np.arange(size) + number * size
    lists = {"items": items, "copies": np.ones(size, int), "vectors": rng.normal(size=size * length).astype(np.float32)}
    return {"block": pa.scalar(number)} | {name: pa.array([values])[0] for name, values in lists.items()}


def test_comparing_blocks_takes_little_more_than_their_product():
    rng = np.random.default_rng(4)
    a, b = made_up_block(rng, 0), made_up_block(rng, 1)
    left, right = (side["vectors"].values.to_numpy().astype(float).reshape(-1, 64) for side in (a, b))
    compared, multiplied = (min(timeit.repeat(job, timer=time.process_time, number=1, repeat=5))
                            for job in (lambda: embeddings._links(a, b, 0.95), lambda: left @ right.T >= 0.95))
    assert compared < 4 * multiplied


def test_cosines_next_to_the_threshold_are_judged_in_double_precision():
    angles = np.arccos(0.95) + np.array([-1e-9, 1e-9, -1e-3, 1e-3])
    asked = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    found = np.concatenate(list(embeddings._similar(np.array([[1.0, 0.0]]), asked, 0.95)), axis=1)
    assert found.tolist() == [[0, 0], [0, 2]]


def test_each_vector_is_stored_in_one_block(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 50)
    vectors = np.random.default_rng(3).normal(size=(330, 6))
    table = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(vectors)], "item long, copies long, vector array<double>")
    blocks = embeddings.blocks_of_cells(table, np.eye(6)[:3]).collect()
    assert sorted(item for b in blocks for item in b["items"]) == list(range(330)) and max(len(b["items"]) for b in blocks) <= 50
    for b in blocks:
        unit = vectors[b["items"]] / np.linalg.norm(vectors[b["items"]], axis=1, keepdims=True)
        assert np.allclose(np.reshape(b.vectors, (-1, 6)), vectors[b["items"]]) and np.arccos(unit @ b.centre).max() <= b.reach + 1e-6


def labelled(spark, spoil) -> tuple:
    rng = random.Random(9)
    texts = [(i, spoil(sentence(rng, 60), i, rng) if i % 3 == 0 else sentence(rng, 60)) for i in range(400)]
    return (spark.createDataFrame(texts, "doc_id long, text string"),
            spark.createDataFrame([(i, int(i % 3 > 0), int(i % 3 == 0)) for i, _ in texts], "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("operator, label, spoil", [
    (toxicity, "toxic", lambda text, i, rng: f"{text} you idiot {rng.choice(['stupid', 'worthless'])} {text}"),
    (quality, "quality", lambda text, i, rng: text.upper().replace(" ", "!! ") if i % 2 else text.replace(" ", "%%% ")),
])
def test_classifiers_on_held_out_rows_and_odd_texts(spark, docs, empty, operator, label, spoil):
    texts, labels = labelled(spark, spoil)
    truth = {r.doc_id: r[label] for r in labels.collect()}
    held = [r for r in operator.score_documents(texts, labels).collect() if r.held_out]
    folds, fold = operator.FOLDS, operator.FOLD
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % folds == fold}
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.95
    drop = operator.drop_toxic if operator is toxicity else operator.drop_poor
    kept = drop(docs, texts, labels)
    assert kept.columns == docs.columns and kept.count() > 50
    assert drop(empty, texts, labels).count() == 0
    unlearned = operator.score_documents(docs, labels.limit(0)).collect()
    assert len(unlearned) == len(rows()) and all(0 <= r.score <= 1 for r in unlearned)


def test_quality_learns_from_every_labelled_document(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), (F.col("id") % 5 > 0).cast("double").alias("label"),
                                      F.array(F.col("id").cast("double")).alias("measures"))
    labels = rows.select("doc_id", F.col("label").alias("quality"))
    learned = measures.training_rows(rows.withColumn("text", F.lit("")), labels, "quality", quality.FOLDS, quality.FOLD)
    assert learned.count() == labels.where(~measures.held_out(quality.FOLDS, quality.FOLD)).count()
    pairs = quality.preferences(rows, {0.0: 6_000, 1.0: 24_000}).collect()
    assert len(pairs) == 24_000 * quality.PARTNERS and 0.45 < np.mean([p.label for p in pairs]) < 0.55
    few = quality.preferences(rows.where("doc_id in (5, 7)"), {0.0: 1, 1.0: 1}).collect()
    assert {p.difference[0] * (2 * p.label - 1) for p in few} == {2.0}  # the good one, 7, minus the poor one, 5


def test_quality_shuffles_measures_instead_of_texts(docs):
    rows = quality.training_measures(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Join") < plan.index("ArrowEvalPython")  # from the result down to the tables


def test_toxicity_learns_from_few_toxic_labels(spark):
    texts, labels = labelled(spark, lambda text, i, rng: f"{text} you idiot {rng.choice(['stupid', 'worthless'])} {text}")
    few = labels.where("toxic = 0 or crc32(cast(concat('fit', doc_id) as binary)) % 4 > 0")  # none to calibrate on
    found = toxicity.score_documents(texts, few).collect()
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in found]) > 0.95


def test_packing_places_every_piece_once(docs, empty):
    packed = packing.pack(packing.cut_documents(docs, 64, default_tokenizer(), end_id=0), 64).collect()
    wanted = expected_ids(0)
    for doc_id in wanted:
        parts = sorted((r.piece, bytes(r.ids)) for r in packed if r.doc_id == doc_id)
        copies = 3 if doc_id == 5 else 1
        assert b"".join(p for _, p in parts[::copies]) == wanted[doc_id].tobytes()
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.02 * sum(ends.values()) / 64 + 1
    assert packing.pack(packing.cut_documents(empty, 64, default_tokenizer(), end_id=0), 64).count() == 0


def test_packed_sequences_keep_the_mixed_order(spark, scratch):
    """Along the sequences, also after storage in many files, every source keeps its share of the tokens."""
    rng = random.Random(2)
    made = [(i, sentence(rng, rng.choice([5, 20, 60])), f"s{int(i % 10 > 6)}") for i in range(3_000)]
    mixed = mixing.mix(spark.createDataFrame(made, "doc_id long, text string, source string"), {"s0": 1.0, "s1": 1.0}, block_chars=2_000)
    mixed.orderBy("position", "rank").select("document.*").repartitionByRange(9, F.monotonically_increasing_id()).write.parquet(f"{scratch}/mixed")
    pieces = packing.cut_documents(spark.read.parquet(f"{scratch}/mixed"), 256, default_tokenizer(), 0, keep_order=True)
    source = {r[0]: r[2] for r in made}
    packed = sorted((r.sequence_id, r.offset, source[r.doc_id], r.length) for r in packing.pack(pieces, 256).collect())
    total, half = sum(r[3] for r in packed), sum(r[3] for r in packed if r[2] == "s1")
    seen = ahead = 0
    for _, _, name, length in packed:
        seen, ahead = seen + length, ahead + length * (name == "s1")
        if seen < 1.8 * half:  # both sources last until here
            assert abs(ahead - seen / 2) < 0.03 * total


def test_url_rules_and_words(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    hosts = [f"{a}{b}.org" for a in WORDS for b in WORDS[:4]] + ["free-casino.org", "casino-bonus.net", "bonus-poker.org"]
    urls = [f"https://{h}/{p}" for h in hosts for p in ("a", "b")]
    special = {
        "http://X.Example.COM/en/1": ("x.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/?q": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://bestpokerbonus.org#x/y": ("bestpokerbonus.org", "", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate([*special, *urls])), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [tuple(found[i])[1:5] for i in range(len(special))] == list(special.values())
    assert {found[i + len(special)].verdict for i, u in enumerate(urls) if "bonus" in u or "casino" in u} == {"block"}
    assert {found[i + len(special)].verdict for i, u in enumerate(urls) if "bonus" not in u and "casino" not in u} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_urls_without_rules(spark):
    pages = spark.createDataFrame([(1, "http://casino.org/x"), (2, "http://garden.org/")], "page_id long, url string")
    assert {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, []).collect()} == {1: (None, "block"), 2: (None, "allow")}


def test_a_word_of_unwanted_hosts_tells_by_itself(spark):
    hosts = [f"{a}{b}.org" for a in WORDS for b in WORDS[:12]] + [f"{bad}{a}lucky.org" for a in WORDS for bad in ("casino", "poker")]
    pages = spark.createDataFrame(list(enumerate(f"http://{h}/" for h in [*hosts, "lucky.net", "lucky-days.org"])), "page_id long, url string")
    found = {r.host: (r.verdict, round(r.log_odds, 2)) for r in url_filter.judge_urls(pages, []).collect()}
    assert (found["lucky.net"][0], found["lucky-days.org"][0], found["riverstone.org"][0]) == ("block", "block", "allow"), found


def test_split_is_the_likeliest_of_all():
    known = {"a": 40, "b": 5, "ab": 30, "ba": 20, "aba": 9, "bb": 1}

    def chance(words: list[str]) -> float:
        return sum(math.log(known[w] / 200) if w in known else -math.log(200) - 2.3 * len(w) for w in words)

    def splits(text: str) -> list[list[str]]:
        return [[text[:i], *rest] for i in range(1, len(text) + 1) for rest in splits(text[i:])] if text else [[]]

    for letters in map("".join, itertools.product("abx", repeat=6)):
        found = url_filter.split_letters(letters, known, 200)
        assert "".join(found) == letters and math.isclose(chance(found), max(map(chance, splits(letters))))


def test_url_words_are_all_known_however_rare(spark):
    word = url_filter.F.expr("translate(lpad(id, 6, '0'), '0123456789', 'bcdfghjklm')")
    common = spark.range(210_000).select(url_filter.F.explode(url_filter.F.expr("array('a', 'b', 'c')")).alias("host"), word.alias("piece"))
    rare = [("d", "zzuyyi"), ("e", "zzuyyi"), ("d", "zzoyya"), ("e", "zzoyya"), ("f", "zzuyyizzoyya")]
    splits = url_filter.split_pieces(common.union(spark.createDataFrame(rare, common.schema)))
    assert splits.where("piece = 'zzuyyizzoyya'").first().words == ["zzuyyi", "zzoyya"]


def test_page_text(spark):
    page = ("<html><head><title>T</title><script>a='</p>'</script></head><body><nav><a>Menu</a></nav><article><h1>A &amp; B</h1>"
            "<p><b>one\n  two<br><p>th<i>re</i>e &lt;4<div class='reader-comments'>me too</div></article><aside>x</aside><footer>&copy;</footer>")
    site = [(i, f"http://s.org/{i}", f"<div class=x>Welcome!</div><div>text {i}</div>") for i in range(20)]
    pages = [(100, "http://a.org/", page), (101, None, None), (102, "http://a.org/", "plain & simple")]
    found = {r.page_id: r.text for r in site_style.extract_text(spark.createDataFrame(site + pages, "page_id long, url string, html string")).collect()}
    assert found[100] == "A & B one two three <4"
    assert (found[101], found[102]) == ("", "plain & simple")
    assert all(found[i] == f"text {i}" for i in range(20))


def test_page_text_keeps_headings_and_closes_elements(spark):
    site = [(i, f"http://s.org/{i}", f"<article><h2>Summary</h2><p>text {i}</p><h2>Parts</h2><h3>First</h3><p>part {i}</p>"
             "<h2>Newsletters</h2><p>Write to us!</p></article>") for i in range(30)]
    odd = [(100, "http://a.org/", "<article><ul><li class=ad>buy<li>one<ul><li>two<li class=ad>x</ul><li>three</ul></article>"),
           (101, "http://b.org/", "<nav>Menu<article><table><tr><td class=ad>buy<td>four<tr><td>five</table></article>"),
           (102, "http://c.org/", "<main><dl><dt class=ad>buy<dd>six</dl></main>")]
    found = {r.page_id: r.text for r in site_style.extract_text(spark.createDataFrame(site + odd, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Summary text {i} Parts First part {i}" for i in range(30))
    assert [found[i] for i in (100, 101, 102)] == ["one two three", "four five", "six"]


def test_page_text_without_what_a_site_repeats_in_its_articles(spark):
    bar = "<ul class=tools><li>Print<li>Mail<li>Save</ul>"
    site = [(i, f"http://s.org/{i}", f"<nav>menu {i}</nav><article><p>first {i}<p>second {i}<p>Write to us!{bar}"
             f"<div class=mood>Mood {i % 2}</div></article>") for i in range(40)]
    copies = [(100 + i, "http://copies.org/", f"<nav>menu {i}</nav><main><p>one<p>two</main>") for i in range(40)]
    few = [(200 + i, f"http://few.org/{i}", f"<footer>end</footer><main><p>text {i}<p>Write to us!</main>") for i in range(3)]
    pages = spark.createDataFrame(site + copies + few, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in site_style.extract_text(pages).collect()}
    assert all(found[i] == f"first {i} second {i}" for i in range(40))
    assert all(found[100 + i] == "one two" for i in range(40))
    assert all(found[200 + i] == f"text {i} Write to us!" for i in range(3))


def test_pipeline_keeps_columns_and_survives_odd_rows(spark, odd_dir, empty):
    kept = spark.read.parquet(odd_dir + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, odd_dir)
        if name != "packing":
            assert kept.columns == before.columns
    assert kept.count() > 500
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd_dir).count() == 0
