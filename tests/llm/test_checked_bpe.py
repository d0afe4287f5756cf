"""Ids against the tokenizers library, and the way back."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm import checked_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda texts: [np.array(e.ids, np.uint32).tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_the_library(library):
    vocab, rng = checked_bpe.Vocabulary(PATH), random.Random(1)
    texts = ["", "a <|endoftext|> b", "<|endoftext|><|endoftext|>  y", "it's  we'll\n\n x\x1cy z　", "é" * 3000, "Ünïcode 漢字かな ١٢٣ é 👩‍👩‍👧", "=" * 999]
    for letters in ("a", "ab", "aeinorst ", "01 ", "=-", "é漢a", " \n\t", "".join(map(chr, range(1, 400)))):
        texts += ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(500)] + ["".join(rng.choices(letters, k=5000))]
    assert vocab.encode(texts) == library(texts)
    assert [vocab.decode(i) for i in vocab.encode(texts)] == texts
    assert vocab.encode(texts[::-1]) == library(texts)[::-1]  # known words by now


def test_pairs_stay_apart_exactly_if_merging_leaves_them():
    vocab, rng = checked_bpe.Vocabulary(PATH), np.random.default_rng(2)
    a, b = rng.integers(0, 50_000, (2, 5000))
    merged = [vocab.merge(vocab.tokens[x] + vocab.tokens[y]) == [x, y] for x, y in zip(a.tolist(), b.tolist(), strict=True)]
    assert vocab.stay_apart(a, b).tolist() == merged and 100 < sum(merged) < 4900


def test_other_tokenizer_files_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        checked_bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_documents_round_trip(spark, library):
    rows = [(1, "some text", "x"), (1, "some text", "x"), (None, "no id", None), (2, None, "x"), (3, "", "x"), (4, "long \n" * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = checked_bpe.encode_documents(docs, PATH)
    found = sorted(((r.doc_id or 0, bytes(r.ids), r.n_tokens) for r in encoded.collect()))
    assert found == sorted((i or 0, ids, len(ids) // 4) for (i, _, _), ids in zip(rows, library([t or "" for _, t, _ in rows]), strict=True))
    assert sorted((r.doc_id or 0, r.text) for r in checked_bpe.decode_documents(encoded, PATH).collect()) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert checked_bpe.encode_documents(docs.limit(0), PATH).count() == 0
