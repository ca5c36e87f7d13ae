"""Spans of personal data and secrets in random, crowded and very long texts."""

from __future__ import annotations

import hashlib
import random
import re
import time

from carelake.llm import personal_data, secrets

# Plain forms of the four kinds, and what a match must meet. All values below are made up.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
}


def luhn(figures):
    doubled = [int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(figures))]
    return sum(doubled) % 10 == 0


def plain(text):
    """Counts per kind and digest of all places."""
    found = {k: [m.span() for m in re.finditer(p, text or "") if ok(m[0], re.sub("[^0-9]", "", m[0]))] for k, (p, ok) in PLAIN.items()}
    places = ",".join(f"{k}:{a}:{b}" for k, spans in found.items() for a, b in spans)
    return [len(s) for s in found.values()], hashlib.sha256(places.encode()).hexdigest()


def test_random_texts_equal_the_plain_patterns(spark, tmp_path):
    draw = random.Random(8)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567", "030 1234 5678", "10.0.0.1", "999.1.1.1", "1.2.3.4.5", "a.b@c.de", "x@y", "a@b.c@d.e", "call", " ", "é", "🙂", "+", "1", ".", "-", "\n", "me [at] here.org"]
    texts = ["".join(draw.choice(pieces) + draw.choice(["", " "]) for _ in range(draw.randrange(40))) for _ in range(400)] + [None, ""]
    texts += [" ".join(draw.choice(pieces) for _ in range(5000))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = personal_data.document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [([r.n_email, r.n_ip, r.n_card, r.n_phone], r.base_sha256) for r in got] == [plain(t) for t in texts]


def test_many_matches_in_one_text_take_seconds(spark):
    addresses = " ".join(f"10.{i % 200}.{i // 200 % 200}.7" for i in range(100_000))
    phones = "\n".join(f"+1 555 {i:03d} 4567" for i in range(1000)) * 20
    table = spark.createDataFrame([(1, addresses), (2, phones)], "doc_id long, text string")
    start = time.time()
    got = {r.doc_id: len(r.found) for r in personal_data.personal_data(table).collect()}
    assert got == {1: 100_000, 2: len(re.findall(PLAIN["phone"][0], phones))}
    assert time.time() - start < 60


def test_very_long_values(spark):
    long = "aB3+" * 2_500_000
    texts = [f"token={long}", f'api_key: "{long}"', f"secret = {long}.", "password=" + "x1'y&z" * 100_000, "token=" + "." * 100_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in secrets.find_secrets(table, path_col=None).collect():
        found.setdefault(r.doc_id, []).append(r.end - r.start)
    assert found[0] == found[1] == found[2] == [len(long)]
    assert found[3] == [600_000] and 4 not in found
