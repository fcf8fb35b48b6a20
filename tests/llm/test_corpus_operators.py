"""The corpus operators against brute force, exact round trips or held-out accuracy.

All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir
from touchline.llm import (language_id, ngram_join, packing, piece_encoding, preferences, privacy, quality_classifier,
                           quality_rules, toxicity, vector_search)

ODD_TEXTS = [None, "", " ", "\n\n", "a", "one two", "same text here now again", "same text here now again",
             "é 日本 🎉 \t x\x0by", "word " * 3000, "<s> <|endoftext|> ▁  two  spaces", "Mail a.b@c.de, card 4111 1111 1111 1111."]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int"


def documents(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, "en" if i % 2 else None, "web", None if t is None else len(t), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def random_texts(n, seed, words=40):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.5:  # a copy with a few words changed
            copy = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(1, words * 3))))
    return texts


def test_pieces_equal_the_library(spark):
    path = piece_encoding.model_path(None, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD_TEXTS + random_texts(100, 1)
    got = {r.doc_id: r for r in piece_encoding.piece_digests(documents(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_digests_are_of_the_decoded_ids():
    with open(piece_encoding.model_path(None, "piece_bpe_32k.model"), "rb") as f:
        coder = piece_encoding.PieceCoder(f.read())
    coder.pieces[coder.encode("the")[0]] = "▁THE"  # a vocabulary that does not give back this word
    assert coder.digest("see the end")[2] == hashlib.sha256(b"see THE end").hexdigest()


def test_packing_places_every_token_once(spark):
    path = piece_encoding.model_path(None, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + random_texts(200, 2)
    rows = packing.pack_documents(documents(spark, texts), path, capacity=256).collect()
    lengths, sequences = defaultdict(int), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == lengths[r.doc_id]
        lengths[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert lengths == {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    fits: list[int] = []  # first fit, longest first
    for length in sorted((r.length for r in rows), reverse=True):
        k = next((k for k, used in enumerate(fits) if used + length <= 256), len(fits))
        fits[k:k + 1] = [(fits[k] if k < len(fits) else 0) + length]
    assert len(sequences) <= len(fits)


def test_packing_beats_best_fit_where_that_fails(spark):
    rng, size = random.Random(0), []
    for _ in range(20):  # triples that fill a sequence exactly
        a = rng.randint(250, 500)
        b = rng.randint(250, max(250, 750 - a))
        size += [a, b, 1000 - a - b]
    plain = len(packing.place([], range(len(size)), size, 1000))
    pieces = spark.createDataFrame(list(enumerate(size)), "item long, length long")
    rows = packing.pack(pieces, 1000).collect()
    assert sorted(r.item for r in rows) == list(range(60)) and len({r.sequence_id for r in rows}) < plain


def test_packed_pieces_hold_the_token_ids(spark):
    path = piece_encoding.model_path(None, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + random_texts(20, 7)
    ids = defaultdict(list)
    for r in packing.pack_documents(documents(spark, texts), path, capacity=64).orderBy("doc_id", "piece").collect():
        piece = np.frombuffer(r.ids, "<u4").tolist()
        assert len(piece) == r.length
        ids[r.doc_id] += piece
    assert ids == {i: [*library.encode(t or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
                   for i, t in enumerate(texts)}


def test_groups_equal_brute_force(spark):
    texts = ODD_TEXTS + random_texts(250, 3)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = ngram_join.similar_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = ngram_join.one_per_group(documents(spark, texts), 4, 85)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_copies_too_different_to_link_are_not_all_compared(spark, monkeypatch):
    rng = random.Random(5)  # made-up copies of one text, each with words of its own
    base = [f"w{k}" for k in range(400)]
    texts = [" ".join(base)]
    for copy in range(60):
        words = list(base)
        for at in rng.sample(range(400), 12):
            words[at] = f"c{copy}x{at}"
        texts.append(" ".join(words))
    compared, near = [], ngram_join.outlines_near

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return near(pairs, *rest)
    monkeypatch.setattr(ngram_join, "outlines_near", counted)
    got = ngram_join.similar_groups(documents(spark, texts)).collect()
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    linked = [i for i, s in enumerate(sets) if 100 * len(s & sets[0]) >= 85 * len(s | sets[0])]
    assert {r.doc_id for r in got if r.component_id == 0} == set(linked)
    assert sum(compared) < 3 * len(texts)


def meetings(spark, sets, components, percent):
    """The pairs that `rare_meetings` finds at home 0, and those of different components that link."""
    members = spark.createDataFrame([(0, i, c, len(s), c != 0) for i, (s, c) in enumerate(zip(sets, components))],
                                    "home long, set_id long, component long, n long, away boolean")
    fragments = spark.createDataFrame([(i, [sorted(s)]) for i, s in enumerate(sets)], "set_id long, fragments array<array<long>>")
    found = [tuple(sorted(r)) for r in ngram_join.rare_meetings(members, fragments, percent).collect()]
    assert len(found) == len(set(found))
    return set(found), {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j])
                        if components[i] != components[j] and 100 * len(a & b) >= percent * len(a | b)}


def test_near_copies_meet_on_rare_ngrams(spark):
    rng = random.Random(9)
    copies = [set(rng.sample(range(100), rng.randint(74, 100))) | {rng.randrange(100, 400) for _ in range(rng.randint(0, 22))}
              for _ in range(90)]
    copies += [s - {min(s)} | {1000 + k} for k, s in enumerate(copies[:40])]
    found, linked = meetings(spark, copies, [k * (k % 3 > 0) for k in range(len(copies))], 80)
    assert len(linked) > 40 and linked <= found


def test_near_copies_with_changes_of_their_own_do_not_meet(spark):
    near = [set(range(146)) - {(7 * k + i) % 146 for i in range(5)} | {1000 * k + i for i in range(200, 205)} for k in range(150)]
    far = [set(range(146)) - {(5 * k + i) % 146 for i in range(17)} | {1000 * k + i for i in range(500, 517)} for k in range(150)]
    far.append(far[0] - {0, 50} | {1, 2})
    found, linked = meetings(spark, near + far, [0] * 150 + [*range(150, 301)], 80)
    assert linked == {(150, 300)} <= found and len(found) < 300


def test_texts_needed_again_are_picked_before_they_move(spark):
    rows = spark.range(5000).selectExpr("id - 2500 AS doc_id", "'text' AS text")
    wanted = rows.where("doc_id % 50 = 0").select("doc_id")
    found = {r.doc_id for r in ngram_join.marked(rows, wanted).collect()}
    assert {r.doc_id for r in wanted.collect()} <= found and len(found) < 110


def test_rules_count_as_defined(spark):
    texts = ODD_TEXTS + ["a b c d e f a b c d e # $\nx y\nx y\n\n", "Same line here\n" * 4] + random_texts(50, 4)
    frame = documents(spark, texts)
    for r in quality_rules.measures(quality_rules.with_statistics(frame)).collect():
        text = r.row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    kept = quality_rules.filter_documents(frame)
    assert kept.columns == frame.columns and 0 < kept.count() < len(texts)


def test_thresholds_follow_the_range_of_the_group(spark):
    rng = random.Random(6)
    plain = [" ".join("abcdefgh"[:rng.randint(3, 6)] + str(rng.randrange(999)) for _ in range(60)) for _ in range(80)]
    signs = [" ".join(w + "#" * (k % 3 == 0) for k, w in enumerate(t.split(" "))) for t in plain[:8]]  # about 5%
    lines = ["\n".join([*(t[k:k + 30] for k in range(0, 240, 30)), *[t[:30]] * 3]) for t in plain[8:12]]
    one_sign = [plain[12] + " #", plain[13] + "\n" + plain[13][:20] + "\n" + plain[13][:20]]
    texts = plain + one_sign + signs + lines
    rows = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.filter_documents(rows).collect()}
    assert kept == set(range(len(plain) + len(one_sign)))


def test_long_text_with_few_signs_stays_where_most_have_none(spark):
    rng = random.Random(8)

    def words(n):
        return [f"w{rng.randrange(99999)}" for _ in range(n)]
    texts = [" ".join(words(60)) for _ in range(150)] + [" ".join([*words(4000), "#", "#", "$", "%"]), " ".join(["#$%&|<>*"] * 8 + words(30))]
    kept = {r.doc_id for r in quality_rules.filter_documents(documents(spark, texts)).collect()}
    assert kept == set(range(151))


def test_personal_data_is_found_and_masked(spark):
    text = "é Ask a.b@c.de or +49 (30) 1234-5678, 10.0.0.255, 300.1.1.1, 4111 1111 1111 1111 and 4111 1111 1111 1112."
    frame = documents(spark, ODD_TEXTS + [text])
    found = privacy.with_entities(frame).where(F.col("row.doc_id") == len(ODD_TEXTS)).select("entities").first()[0]
    assert [(privacy.KINDS[x.kind], text[x.start:x.end]) for x in found] == [
        ("email", "a.b@c.de"), ("phone", "+49 (30) 1234-5678"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    clean = {r.doc_id: r.text for r in privacy.sanitised(frame).collect()}
    assert clean[len(ODD_TEXTS)] == ("é Ask [EMAIL] or [PHONE], [IP], 300.1.1.1, [CARD] and 4111 1111 1111 1112.")
    assert clean[0] is None and clean[8] == ODD_TEXTS[8]


def test_terms_that_reveal_an_address_are_removed(spark):
    filler = random_texts(300, 5)
    told = [f"{a} harbourmaster {b} write to ann@port.example soon" for a, b in zip("abcdefgh", "stuvwxyz")]
    rows = {r.doc_id: r.text for r in privacy.sanitised(documents(spark, filler + told)).collect()}
    assert all("harbourmaster" not in rows[len(filler) + i] and "[EMAIL]" in rows[len(filler) + i] for i in range(8))
    assert all(rows[i] == t for i, t in enumerate(filler))


def test_revealing_terms_are_removed_from_all_texts(spark):
    filler, far = random_texts(300, 5), "abc de " * 40
    told = [f"{a} Quy {b} {far} ann@port.example {far} {b} quy {a}" for a, b in zip("fghijk", "stuvwx")]
    texts = filler + told + ["Only quy is here, not quyx"]
    rows = {r.doc_id: r.text for r in privacy.sanitised(documents(spark, texts)).collect()}
    assert all(not re.search(r"\bquy\b", rows[i].lower()) for i in range(len(filler), len(texts)))
    assert rows[len(texts) - 1] == "Only  is here, not quyx"
    assert all(rows[i] == t for i, t in enumerate(filler))


def test_preferences_share_the_prompt(spark):
    turns = [(1, s, 0, "user", "Hi") for s in ("chosen", "rejected", "rejected")] + [
        (1, "chosen", 1, "assistant", "Hello!"), (1, "rejected", 1, "assistant", None), (2, "chosen", 0, "user", "x"),
        (None, "chosen", 0, "user", "lost")]
    got = {r.pair_id: r for r in preferences.preference_examples(
        spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert got.keys() == {1, 2} and got[1].prompt == "<|user|>\nHi<|end|>\n"
    assert [got[1].chosen[m.start:m.end] for m in got[1].chosen_mask] == ["Hello!<|end|>\n"]
    assert [got[1].rejected[m.start:m.end] for m in got[1].rejected_mask] == ["<|end|>\n"]
    assert got[2].prompt == "" and got[2].rejected == "" and got[2].chosen == "<|user|>\nx<|end|>\n"


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-50, 50, (400, 8))
    x[100:200] = x[100]  # many equal vectors: ties go to the smaller id
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(999, None)], "vec_id long, vector array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_k(
        rows, rows.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"), 7).collect()}
    want = {}
    for q in range(0, 400, 50):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        want |= {(q, k + 1): (i, scores[i]) for k, i in enumerate(best)}
    assert got == want


def test_repeated_queries_are_answered_once(spark):
    rows = spark.createDataFrame([(i, [i, 1]) for i in range(30)], "vec_id long, vector array<long>")
    asked = spark.createDataFrame([(3, [3, 1])] * 2, "query_id long, vector array<long>")
    assert [r.vec_id for r in vector_search.top_k(rows, asked, 5).orderBy("rank").collect()] == [29, 28, 27, 26, 25]


def test_disguised_words_are_restored(spark):
    frame = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    costs = toxicity.trigram_costs({r["code"]: r["n"] for r in toxicity.letter_trigrams(frame).collect()})
    for disguised, plain in {"m0r0n": "moron", "lo$er": "loser", "stuuuupid": "stupid", "s.c.u.m": "scum"}.items():
        assert toxicity.restore(disguised, costs) == plain
    # Made-up disguises: digits between spaces, a doubled letter, and runs longer than any word.
    model = toxicity.ToxicityModel(costs, {"idiot": 2.0, "moron": 2.0, "loser": 2.0, "stupid": 2.0}, 0.0)
    longer = "the and of the idiot and the other ones are there and that is the one " * 2
    for text, plain in {"an i d 1 o t": "idiot", "m 0 r 0 n": "moron", "l 0 s e r here": "loser", "so stuupid": "stupid",
                        " ".join(longer.replace(" ", "")): "idiot", longer.strip().replace(" ", "|"): "idiot"}.items():
        assert any(w.startswith(plain) for w in model.words(text)), text


@pytest.mark.parametrize("score,label,least", [(toxicity.document_toxicity, "toxic", 0.95),
                                               (quality_classifier.document_quality, "quality", 0.9)])
def test_classifiers_on_held_out_documents(spark, score, label, least):
    tables = data_dir("sf0.1")
    rows = score(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_languages_of_held_out_documents(spark):
    tables = data_dir("sf0.01")
    rows = language_id.document_languages(spark, tables).where("held_out").join(
        spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert rows.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.98
    model = language_id.LanguageModel(["abc abc", "xyz xyz"], ["a", "x"])
    got = [r.lang_pred for r in language_id.predict_languages(documents(spark, [None, "12 3", "abc"]), model).collect()]
    assert got == ["und", "und", "a"]


def test_empty_tables(spark):
    none, labels = documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert ngram_join.similar_groups(none).count() == 0
    assert quality_rules.filter_documents(none).count() == 0
    assert privacy.sanitised(none).count() == 0
    assert packing.pack_documents(none, piece_encoding.model_path(None, "word_bpe_49k.json")).count() == 0
    assert language_id.predict_languages(none, language_id.fit_language_model(none)).count() == 0
    assert quality_classifier.fit_network(none, labels).probability("") == 0.5
    assert toxicity.fit_toxicity(none, labels).score("") == 0.5
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.top_k(empty, empty.withColumnRenamed("vec_id", "query_id")).count() == 0
