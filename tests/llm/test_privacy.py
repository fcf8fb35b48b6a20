"""Personal data against a plain version. All names, numbers and addresses are made up for the tests."""

import hashlib
import random
import re

from touchline.llm import privacy

SCHEMA = "doc_id long, text string, row string, spans int"
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_entities(text):
    found = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), k, m.end(), kind))
    return sorted(found)


def test_report_equals_the_plain_version(spark):
    rng = random.Random(4)
    pieces = ["a.b@c.de", "x@y", "@", "é", " ", "\n", "-", ".", "+", "(", ")", "12", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "10.0.0.255", "300.1.1.1", "1.2.3", "+49 30 1234567", "+1", "0", "word", "ann@port.example", "😀", "378282246310005"]
    texts = [None, "", "7" * 5000, "a." * 3000 + "@b.c"] + ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += texts[:10]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    for r in privacy.entity_report(rows).collect():
        want = plain_entities(texts[r.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in want)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(w[3] == k for w in want) for k in PLAIN), texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert not listed or set(listed.split(",")) <= set(r.spans.split(","))


def test_names_in_fixed_signatures_are_removed_but_copies_are_left(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("klmnop", k=9)) for _ in range(30000)]
    filler = [" ".join(rng.choices(words, k=40)) for _ in range(400)]
    signed = [" ".join(rng.choices(words, k=30)) + " regards Maria Lopezova ann@port.example" for _ in range(12)]
    original = " ".join(rng.choices([w + "x" for w in words], k=60)) + " bob@quay.example"
    copies = [original.replace(" ", f" {rng.choice(words)} ", 1) for _ in range(30)]
    texts = filler + signed + copies + ["Ask Lopezova"]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    clean = {r.doc_id: r.text for r in privacy.sanitised(rows).collect()}
    assert all("Lopezova" not in clean[i] and "Maria" not in clean[i] for i in range(400, 412))
    assert clean[len(texts) - 1] == "Ask "
    assert [clean[i] for i in range(400)] == filler
    assert [clean[412 + i] for i in range(30)] == [c.replace("bob@quay.example", "[EMAIL]") for c in copies]
