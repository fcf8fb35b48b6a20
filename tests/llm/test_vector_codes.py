"""Vector codes against a plain version."""

import numpy as np

from touchline.llm import vector_codes


def plain(x, parts, entries, rounds):
    cut = x.reshape(len(x), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        far = ((cut[:, :, None] - books[None]) ** 2).sum(axis=-1)
        codes = far.argmin(axis=-1)
        for p in range(parts if turn < rounds else 0):
            for e in range(books.shape[1]):
                near = cut[codes[:, p] == e, p]
                if len(near):
                    books[p, e] = near.sum(axis=0) // len(near)
    return books, codes, far.min(axis=-1).sum(axis=1)


def test_codes_equal_the_plain_version(spark, monkeypatch):
    rng = np.random.default_rng(1)
    monkeypatch.setattr(vector_codes, "SIBLINGS", 7)  # many blocks of trie nodes
    x = rng.integers(-9, 9, (500, 12))
    x[100:250, :6] = x[100, :6]  # copies of whole parts, and ties
    rows = [(i, v.tolist(), "a", 1) for i, v in enumerate(x)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>, error string, coded int").repartition(3)
    books = vector_codes.fit_codebooks(frame, parts=4, entries=20, rounds=3)
    want_books, codes, error = plain(x, 4, 20, 3)
    assert (books == want_books).all()
    got = {r.vec_id: (r.codes, r.error) for r in vector_codes.encoded(frame, books).collect()}
    assert got == {i: (c.tolist(), e) for i, (c, e) in enumerate(zip(codes, error))}


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, []), (None, [1e30, -1e30]),
            (1, [0.5, -0.001])]
    whole = vector_codes.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "embedding")
    most = vector_codes.LARGEST
    assert sorted((r.vec_id or 0, r.vector) for r in whole.collect()) == [(0, [most, -most]), (1, [128, -1]), (1, [128, -1])]
    books = vector_codes.fit_codebooks(whole, parts=2, entries=64, rounds=2)
    assert books.shape == (2, 3, 1)
    assert [r.error for r in vector_codes.encoded(whole, books).collect()] == [0, 0, 0]
    none = whole.where("false")
    assert vector_codes.encoded(none, vector_codes.fit_codebooks(none)).count() == 0
