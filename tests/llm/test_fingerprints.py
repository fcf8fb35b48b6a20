"""Fingerprints against brute force. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from touchline.llm import fingerprints

SCHEMA = "doc_id long, text string, range string, guest int, next string"


def texts_of(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    return [" ".join(rng.choices(words, k=rng.randint(30, 90))) for _ in range(n)]


def bits_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("bits")).collect()
    return [r.bits for r in sorted(found)]


def differ(a, b):
    return sum(bin((x ^ y) & (2 ** 64 - 1)).count("1") for x, y in zip(a, b))


def test_equal_texts_agree_and_changed_ones_stay_near(spark):
    base = texts_of(60, 1)
    changed = [t.replace(" ", " new ", 1) for t in base]
    odd = [None, "", " \n", "one", "ONE ", "Straße 日本 🎉", "word " * 20000]
    bits = bits_of(spark, base + base + changed + odd)
    assert bits[:60] == bits[60:120]
    assert max(differ(a, b) for a, b in zip(bits, bits[120:180])) < 50
    assert min(differ(a, b) for a, b in zip(bits, bits[1:60])) > 80
    nothing, blank, space, one, same, _, long = bits[180:]
    assert nothing == blank == space == [0, 0, 0, 0] and one == same != nothing and len(long) == 4


def test_search_finds_all_within_the_radius(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2, (6, 256))
    rows = [c ^ (rng.permutation(256) < k) for c in centres for k in range(0, 24) for _ in range(2)]
    numbers = [np.packbits(r.astype("uint8"), bitorder="little").view("int64").tolist() for r in rows]
    frame = spark.createDataFrame([(n,) for n in numbers + numbers[:5] + [None]], "bits array<long>")
    asked = [numbers[k] for k in (0, 50, 97, 150)]
    queries = spark.createDataFrame([(n,) for n in asked + [None]], "bits array<long>")
    want = {(tuple(q), tuple(n), differ(q, n)) for q in asked for n in numbers if differ(q, n) <= 9}
    for shared in (1, 2):
        found = fingerprints.within_radius(queries, frame, 9, shared).collect()
        assert len(found) == len(want) > 20
        assert {(tuple(r.query), tuple(r.bits), r.distance) for r in found} == want


def test_next_document_across_ranges(spark):
    ids = random.Random(3).sample(range(10 ** 9), 150)
    rows = spark.createDataFrame([(i, str(i), "x", 1, "y") for i in ids], SCHEMA)
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(rows, "text").collect()}
    ordered = sorted(ids, reverse=True)
    assert got == {a: str(b) for a, b in zip(ordered, ordered[1:] + ordered[:1])}
    # repeated ids follow each other by text, rows without an id come last
    some = spark.createDataFrame([(5, "b"), (5, "a"), (None, "z"), (9, None)], "doc_id long, text string")
    assert sorted((r.text or "", r.next_text) for r in fingerprints.with_next(some, "text").collect()) == [
        ("", "a"), ("a", "b"), ("b", "z"), ("z", None)]
    assert fingerprints.with_next(some.where("doc_id = 5 and text = 'a'"), "text").first().next_text == "a"
    assert fingerprints.with_next(some.where("false"), "text").count() == 0
