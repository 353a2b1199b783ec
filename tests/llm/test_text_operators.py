"""The text operators against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from marketlens.llm import pii, secrets
from marketlens.llm.bpe import ReusingEncoder, decode_documents, encode_documents, token_digests
from marketlens.llm.components import connected_components
from marketlens.llm.decontamination import find_benchmark_passages, passage_report
from marketlens.llm.importance import draw_by_importance, kth_largest, select_documents
from marketlens.llm.mixing import Mixer, _fitted, _grams, _tables, _tallied, score_documents
from marketlens.llm.simhash import fingerprint, fingerprint_links, near_duplicates, segment_keys
from marketlens.llm.substrings import kept_words_report, repeated_passages
from marketlens.llm.text import NOT_SPACE, Words, text_slices
from marketlens.llm.tokenfiles import compress, expand, read_token_files, rule_widths, write_token_files
from marketlens.llm.topk import top_inner_products

DOCUMENTS = "doc_id long, text string, spans string"
# nulls, blanks, repeated rows and texts, and a column named like a result
ODD = [(1, "One two  three\nfour five six", "x"), (2, None, None), (3, "", "x"), (4, " \t ", "x"), (5, "One two three four five six", "x"),
       (5, "One two three four five six", "x"), (6, "é ß 中文 <|endoftext|> ok", None), (7, "word " * 3000, "x"), (None, "No id here", "x")]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame(ODD, DOCUMENTS)


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_ids_equal_the_library(tokenizer):
    import pyarrow as pa

    draw = random.Random(1)
    parts = [" ", "  ", "\n", "a", "b", "'", "'s", "'ll", "12", "é", "\x85", "\xa0", "\x1c", "<|endoftext|>", "\t", "!", "中", "the", " cat"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 80))) for _ in range(1500)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    encoder = ReusingEncoder(tokenizer, chunk_bits=3, words=500, chunk_ids=2000)
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for way in (encoder.encode_texts, encoder.encode_chunked):
        assert [ids.tolist() for _, data, offsets in text_slices(batch, "text", 4096) for ids in way(data, offsets)] == expected


def test_encoding_round_trip(odd_rows, no_rows, tokenizer):
    rows = decode_documents(encode_documents(odd_rows, tokenizer), tokenizer).collect()
    assert sorted(r.decoded for r in rows) == sorted(t or "" for _, t, _ in ODD)
    assert token_digests(encode_documents(no_rows, tokenizer), tokenizer).count() == 0


def test_grammar_round_trip():
    ids = np.random.default_rng(1).zipf(1.3, 50_000).clip(0, 60_000).astype(np.uint32)
    for sample in (ids, np.full(1001, 7, dtype=np.uint32), ids[:1]):
        base, rules, codes = compress(sample)
        assert np.array_equal(expand(base, rules, codes), sample)
        assert np.where(codes < base, 1, np.append(rule_widths(base, rules), 0)[np.maximum(codes.astype(np.int64) - base, -1)]).sum() == len(sample)


def test_token_files(spark, odd_rows, tokenizer, tmp_path):
    write_token_files(odd_rows, tokenizer, f"{tmp_path}/files", end_id=2)
    rows = read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 5, 6, 7]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert all(r.ids[-4:] == b"\x02\0\0\0" for r in rows)


def test_components(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 51), (51, 50), (60, 60), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, 50: 50, 51: 50}


def test_fingerprint_keys_find_all_pairs(spark):
    draw = random.Random(2)
    a = np.array([draw.getrandbits(64) for _ in range(3000)], dtype=np.uint64)
    b = a ^ np.array([sum(1 << k for k in draw.sample(range(64), draw.randint(0, 2))) for _ in a], dtype=np.uint64)
    assert all(set(x) & set(y) for x, y in zip(segment_keys(a.view(np.int64)).tolist(), segment_keys(b.view(np.int64)).tolist()))
    crowd = {0}  # one large group in which many share each key
    while len(crowd) < 300:
        crowd.add(draw.choice(sorted(crowd)) ^ 1 << draw.randrange(20))
    links = fingerprint_links(spark.createDataFrame([(x,) for x in crowd], "fp long"))
    assert connected_components(links).where("component = 0").count() == 300


def test_linking_broadcasts_nothing(odd_rows):
    found = near_duplicates(odd_rows)
    links = fingerprint_links(found.select(F.conv("fingerprint", 16, -10).cast("long").alias("fp")).distinct())
    for rows in (found, links):
        rows.collect()
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()


def test_mixing_weights_fit_every_byte(spark):
    draw = random.Random(4)  # made-up words
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(80)]
    texts = spark.createDataFrame([(" ".join(draw.choices(words, k=40)),) for _ in range(60)], "text string")
    grams = _tallied(texts, _grams)
    found = grams.toArrow()
    key, n = found["key"].to_numpy().view(np.uint64), found["n"].to_numpy()
    assert n.sum() == sum(len(r.text) + 1 for r in texts.collect())
    padded = np.stack([key >> np.uint64(8 * k) & np.uint64(255) for k in range(4, -1, -1)], axis=1).ravel()
    fresh = Mixer(_tables(grams))
    before = np.abs(fresh.slopes(padded, np.arange(4, len(padded), 5), n)[..., :4]).sum()
    after = np.abs(_fitted(grams, fresh).slopes(padded, np.arange(4, len(padded), 5), n)[..., :4]).sum()
    assert after < before / 10  # near the top of the likelihood of all bytes together


def test_a_byte_is_predicted_once_for_all_places_with_the_same_context():
    class Counting(Mixer):
        predicted = 0

        def logits(self, grams):
            self.predicted += len(grams)
            return super().logits(grams)

    mixer = Counting(np.random.default_rng(5).integers(-99, 99, (4, 1 << 21)).astype(np.int8))
    text = b"one two three " * 200
    scores = mixer.score(np.frombuffer(text * 3, dtype=np.uint8), np.arange(4) * len(text))
    assert mixer.predicted < 30
    assert np.allclose(scores, mixer.score(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))[0])


def test_near_duplicates(odd_rows, no_rows):
    rows = {(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(odd_rows).collect()}
    groups = {i: g for i, _, g in rows}
    assert [groups[k] for k in (1, 2, 3, 4, 5)] == [1, 2, 2, 2, 1]
    assert all(f == format(fingerprint((t or "").lower().encode(), 3) & (1 << 64) - 1, "016x") for i, f, _ in rows for j, t, _ in ODD if i == j)
    assert near_duplicates(no_rows).count() == 0


def test_one_row_of_each_group_stays(spark):
    same, unnamed = "alpha beta gamma delta", "nobody gave this text an id"
    rows = [(1, same), (1, same), (2, same), (None, same), (None, unnamed), (None, unnamed), (3, "the first text of the third"), (3, "and quite another one")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, unnamed), (1, same), (3, "and quite another one"), (3, "the first text of the third")]


def test_benchmark_passages(spark, odd_rows):
    items = spark.createDataFrame([(1, "TWO, three four"), (2, "word word"), (3, None), (4, "..."), (None, "ok"), (1, "zzz")], "item_id int, text string")
    for block in (200_000, 2):
        found = {r.doc_id: (r.n_hit, r.n_items, r.items_sha256) for r in passage_report(find_benchmark_passages(odd_rows, items, 10, block=block)).collect()}
        assert found[1] == found[5] == (3, 1, hashlib.sha256(b"1").hexdigest())
        assert found[7][:2] == (3000, 1) and found[2][:2] == (0, 0)
        assert found[6] == (1, 1, hashlib.sha256(b"null").hexdigest())


def test_top_inner_products(spark):
    draw = np.random.default_rng(3)
    vectors = [(k, [float(x) for x in draw.normal(size=6) * (1 + k % 5)]) for k in range(400)]
    vectors += [(400, None), (401, [1.0, None]), (450, [float("nan")] * 6), (402, vectors[3][1]), (None, [9.0] * 6)]
    found = {tuple(r) for r in top_inner_products(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, 3,
                                                  query_block=3, longest=10).collect()}
    whole = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v in vectors if i is not None and i not in (400, 401, 450)}
    expected = set()
    for q in range(0, 400, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:3]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert found == expected


def test_top_inner_products_over_many_small_files(spark):
    draw = np.random.default_rng(8)
    whole = np.floor(256 * (draw.normal(size=(3000, 6)) * draw.pareto(1.0, size=(3000, 1))).astype(np.float32).astype(float)).astype(int)
    vectors = spark.createDataFrame([(k, [x / 256 for x in v]) for k, v in enumerate(whole.tolist())], "vec_id long, embedding array<double>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")  # a task then reads the ends of some files before the starts of others
    try:
        found = {tuple(r) for r in top_inner_products(vectors, F.col("vec_id") % 50 == 0, longest=10).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {(q, rank + 1, i, -score) for q in range(0, 3000, 50)
                     for rank, (score, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5])}


def test_repeated_passages(spark, odd_rows):
    draw = random.Random(4)
    texts = {}
    for k in range(120):
        words = [draw.choice("aab") for _ in range(draw.randint(0, 40))]
        if k:
            other = texts[draw.randrange(k)].split()
            words[5:5] = other[3:draw.randint(3, 40)]
        texts[k] = " ".join(words)
    first, expected = {}, {}
    for k, t in texts.items():
        w, gone = t.split(), set()
        for i in range(len(w) - 7):
            if first.setdefault(tuple(w[i:i + 8]), k) < k:
                gone |= {*range(i, i + 8)}
        expected[k] = (len(w), len(gone), hashlib.sha256(" ".join(x for i, x in enumerate(w) if i not in gone).encode()).hexdigest())
    found = kept_words_report(repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 8, 3))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    assert sorted((r.doc_id or 0, r.n_removed) for r in kept_words_report(repeated_passages(odd_rows, 4, 2)).collect()) == [
        (0, 0), (1, 0), (2, 0), (3, 0), (4, 0), (5, 6), (5, 6), (6, 0), (7, 0)]


def test_repeated_passages_keep_other_columns(spark):
    rows = [(k, "a b c d e f g h", k * 10, "kept", None) for k in range(3)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, id long, row string, _id string"), 4, 2)
    assert found.columns == ["doc_id", "text", "id", "row", "_id", "repeats"]
    assert sorted((r.doc_id, r.id, r["row"], r.repeats is None) for r in found.collect()) == [(0, 0, "kept", True), (1, 10, "kept", False), (2, 20, "kept", False)]
    assert repeated_passages(found.where("false"), 4, 2).count() == 0


def test_blocks_of_texts_longer_than_places_count(monkeypatch):
    from marketlens.llm import substrings

    data = " ".join(str(k * k) for k in range(1000)).encode()
    words = Words(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]), NOT_SPACE)
    expected = substrings._blocks(words, 50, 10)
    monkeypatch.setattr(substrings, "_PLACE", np.uint64((1 << 7) - 1))
    assert all((a == b).all() for a, b in zip(expected, substrings._blocks(words, 50, 10)))


def test_secrets():
    # made-up credentials: a private key's outline in DER, and a token signed with nothing
    import base64

    number = bytes([2, 1, 0])
    key = base64.b64encode(b"\x30\x3b" + b"\x02\x01\x00" + b"\x02\x20" + b"\x01" * 32 + number * 7 + b"\0" * 1).decode()
    token = ".".join(base64.urlsafe_b64encode(p).decode().rstrip("=") for p in (b'{"alg":"none"}', b'{"sub":"made up"}', b"none"))
    text = f"Token = 'abcdefghijkl' secret:short {token} AKIAABCDEFGHIJKLMN 0123456789abcdef {key}"
    found = [(kind, text[a:b]) for kind, a, b, _ in secrets.find_secrets(text)]
    assert found[:4] == [("assign", "Token = 'abcdefghijkl"), ("signed_token", token), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef")]
    assert secrets.is_der_key(b"\x30\x1b" + number * 9) and not secrets.is_der_key(b"\x30\x1a" + number * 9)


def test_private_keys_over_lines():
    # a made-up key: the outline of nine numbers in DER, 116 characters without padding
    import base64

    key = base64.b64encode(b"\x30\x55\x02\x01\x00" + (b"\x02\x08" + b"\x01" * 8) * 7 + b"\x02\x0a" + b"\x01" * 10).decode()
    wrapped = [key[:64], key[64:]]
    for inside in (key, "\n".join(wrapped), "\r\n".join(wrapped), "\\n".join(wrapped), f"{key[:58]}\n{key[58:]}"):
        for text in (f"{inside}\nHello there", f'{{"key": "-----BEGIN-----\\n{inside}\\n-----END-----\\n"}}'):
            assert [text[a:b] for kind, a, b, _ in secrets.find_secrets(text) if kind == "der_key"] == [inside]


def test_personal_data():
    # made-up people
    text = "Call +1 (017) 555-7713 or write jane.doe7@mail.example.com. Later 017 555-7713 rang, jane.doe7 wrote. Card 4111 1111 1111 1111, order 1234567."
    found = [(kind, text[a:b], base) for kind, a, b, base in pii.find_personal_data(text, pii.Field({}))]
    assert found == [("email", "jane.doe7@mail.example.com", True), ("email", "jane.doe7", False), ("card", "4111 1111 1111 1111", True),
                     ("phone", "+1 (017) 555-7713", True), ("phone", "017 555-7713", False)]
    assert len(pii.find_patterns("a" * 200_000 + "@" + "1" * 200_000)) == 0


def test_field_counts_rare_numbers(spark):
    # made-up people: more forms of addresses than numbers, each found twice
    from itertools import islice, product

    names = ["a".join("1" * n for n in sizes) for sizes in islice(product(range(1, 10), repeat=5), 10_001)]
    texts = [" ".join(f"{n}@example.com" for n in names[k::50]) for k in range(50)] * 2 + ["Call +1 (017) 555-7713, order 1234567."]
    field = pii.fit_field(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert field.shapes[pii._shape("7654321")].argmax() == 0


def test_scans_of_odd_rows(odd_rows, no_rows):
    for scan in (secrets.scan_secrets, pii.scan_personal_data):
        assert scan(odd_rows).count() == len(ODD) and scan(no_rows).count() == 0
    assert {r.text for r in pii.mask_personal_data(odd_rows).collect()} == {t for _, t, _ in ODD}


def test_text_probabilities(spark, odd_rows, no_rows):
    draw = random.Random(5)
    rows = [(k, " ".join(draw.choice(["the", "cat", "sat", "on", "mat"]) for _ in range(60))) for k in range(200)]
    rows += [(k, "".join(draw.choice("qxzjkvw ") for _ in range(200))) for k in range(1000, 1003)]
    scored = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id % 7 = 2 or doc_id >= 1000").collect()}
    assert max(scored[k].bits_per_byte for k in range(2, 200, 7)) < 2 < 6 < min(scored[k].bits_per_byte for k in range(1000, 1003))
    odd = {r.doc_id: r for r in score_documents(odd_rows, "doc_id = 1").collect()}
    assert odd[2].n_tokens == odd[3].n_tokens == 1 and odd[2].score < 0 and score_documents(no_rows, "false").count() == 0


def test_importance_tells_word_order(spark):
    draw = random.Random(7)
    pairs = ["red fox", "old dog", "wet cat", "big cow", "shy owl", "sad ape"]
    rows = [(k, " ".join(p if k % 5 else " ".join(p.split()[::-1]) for p in draw.sample(pairs, 6))) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(300)], "doc_id long, fine int")
    kept = {r.doc_id for r in select_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels, "fine = 1").collect()}
    assert len(kept) > 460 and not [k for k in kept if k % 5 == 0]


def test_importance(spark, odd_rows, no_rows):
    draw = random.Random(6)
    rows = [(k, " ".join(draw.choice(["good", "plain", "words", "here"]) + draw.choice("abcde") for _ in range(30)) + (" rubbish" if k % 5 == 0 else "")) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(300)], "doc_id long, fine int")
    kept = {r.doc_id for r in select_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels, "fine = 1").collect()}
    assert len([k for k in kept if k % 5]) > 460 and not [k for k in kept if k % 5 == 0]
    assert select_documents(odd_rows, labels.limit(0), "fine = 1").count() == len(ODD) and select_documents(no_rows, labels, "fine = 1").count() == 0
    values = [draw.random() for _ in range(500)] + [0.5] * 50
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    assert all(kth_largest(frame, k, few=5) == sorted(values, reverse=True)[k - 1] for k in (1, 260, 550))


def test_draw_follows_importance(spark):
    # two kinds of rows, one e times as likely as the other: n (1 - exp(-t)) + n (1 - exp(-t / e)) = k
    n, k = 20_000, 15_000
    rows = spark.range(2 * n).selectExpr("id as doc_id", "'' as text", "cast(-(id % 2) as double) as importance")
    low, high = 0.0, 20.0
    for _ in range(60):
        t = (low + high) / 2
        low, high = (t, high) if 2 - math.exp(-t) - math.exp(-t / math.e) < k / n else (low, t)
    draws = [draw_by_importance(rows, k, seed=seed) for seed in (1, 2)]
    for drawn in draws:
        counts = {r.importance: r["count"] for r in drawn.groupBy("importance").count().collect()}
        assert sum(counts.values()) == k and abs(counts[0.0] / n - (1 - math.exp(-t))) < 0.015
    assert draws[0].join(draws[1], "doc_id", "left_anti").count() > 1000 and draw_by_importance(rows, 0).count() == 0
