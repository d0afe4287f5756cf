"""Removal of repeated text against brute force, where copies stand in many blocks and parts."""

import numpy as np

from sluice.llm import repeated_text


def test_copies_across_blocks_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    vocabulary = ["".join(rng.choice(list("abcdeü"), 4)) for _ in range(50)]
    phrases = [" ".join(rng.choice(vocabulary, n)) for n in (8, 12, 20, 40, 200)]
    texts = [" ".join([*rng.choice(vocabulary, 20), phrases[i % 5][: 30 + 7 * (i % 40)], *rng.choice(vocabulary, 5), phrases[i * 7 % 5]]) for i in range(400)]
    ids = rng.permutation(len(texts))
    docs = spark.createDataFrame([(int(i), texts[i]) for i in ids], "doc_id long, text string").repartition(7)
    seen, want = {}, {}
    for i, text in enumerate(texts):
        data = text.encode()
        cut = np.zeros(len(data), bool)
        for j in range(len(data) - 49):
            if seen.setdefault(data[j : j + 50], i) < i:
                cut[j : j + 50] = True
        want[i] = bytes(np.frombuffer(data, np.uint8)[~cut])
    found = repeated_text.remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == want and len(found) == len(texts)
    assert sum(map(len, want.values())) < 0.7 * sum(len(t.encode()) for t in texts)


def test_copies_send_less_than_their_text(spark, monkeypatch):
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz "), 4000)) for _ in range(40)]
    docs = spark.createDataFrame([(i, texts[i % 40]) for i in range(800)], "doc_id long, text string").repartition(20)
    frame, sent = type(docs), []
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda self, *by: sent.append(self) or repartition(self, *by))
    found = repeated_text.remove_repeats(docs)
    assert found.where("n_removed = IF(doc_id < 40, 0, 4000)").count() == 800
    size = sum(df.selectExpr(" + ".join(f"sum(length({c}))" for c, kind in df.dtypes if kind == "binary")).first()[0] or 0 for df in sent)
    assert 0 < size < 1.5 * 800 * 4000
