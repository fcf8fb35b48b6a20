"""Importance resampling against a plain version. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib

from touchline.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, weight string, row int, at int"


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000
                        for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_weights_and_draw_equal_the_plain_version(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeé日9", k=rng.randint(1, 7))) for _ in range(500)] + ["x" * 150, "y" * 5000]
    texts = [None, "", "!?", "Straße A-b\x00C", "one", " two  words "] + [
        rng.choice([" ", ", "]).join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(300)]
    texts += texts[:20]
    target = texts[50:60] + [None]
    frame = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    rows = resampling.drawn(resampling.importance_weights(frame, wanted), percent=30).collect()

    s, t = [0] * 10000, [0] * 10000
    for counts, group in ((s, texts), (t, target)):
        for text in group:
            for b in features(text)[1]:
                counts[b] += 1
    total_s, total_t = sum(s), sum(t)
    gain = [math.floor(1000 * math.log((b + 1) * (total_s + 10000) / ((a + 1) * (total_t + 10000)))) for a, b in zip(s, t)]
    want = {}
    for i, text in enumerate(texts):
        n, found = features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        want[i] = n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
    among = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    rank = {i: k + 1 for k, i in enumerate(among[:len(among) * 30 // 100])}
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in rows} == {
        i: (*w, rank.get(i)) for i, w in want.items()}
    drawn = set(rank)
    assert len(drawn & set(range(50, 60))) > 5  # the target's own texts are likelier


def test_no_documents_and_no_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert resampling.drawn(resampling.importance_weights(none, none)).count() == 0
    rows = resampling.drawn(resampling.importance_weights(some, none), percent=100, least_words=0).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3] and sorted(r.n_features for r in rows) == [0, 3, 3]
