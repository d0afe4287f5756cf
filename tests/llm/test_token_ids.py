"""Ids by words against whole texts encoded by the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm.token_ids import WordEncoder


@pytest.mark.parametrize("name, keeps_spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_equal_the_library(name, keeps_spaces):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(3)
    texts = ["", "a <|endoftext|> b", "<|endoftext|>", "It's  we'll\n\n x\x1cy z", "é" * 3000, "Ünïcode 漢字 かな ١٢٣ é 👩‍👩‍👧 İstanbul ǅ ﬁn ſo ᾳ 각 한", "end.\nNext, one. two,\n three", " a", "a ", " b c"]
    for letters in ("ab  ", "aeinorst ", "Ab .,\n", "é漢aß '", "01 x.", "İıßſΣς a", "".join(map(chr, range(1, 800))) + " " * 99, "aé.,  \n\t  "):
        texts += ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(800)]
    library = Tokenizer.from_file(path)
    want = [np.array(e.ids, np.uint32).tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    encoder = WordEncoder(path, keeps_spaces)
    for _ in range(2):
        found = [ids for i in range(0, len(texts), 100) for ids in encoder.encode(texts[i : i + 100])]
        assert [t for t, a, b in zip(texts, found, want, strict=True) if a != b] == []
    assert encoder.encode([None]) == [b""]


@pytest.mark.parametrize("name, keeps_spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_wide_white_space_beside_spaces_and_at_the_ends(name, keeps_spaces):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(4)
    parts = ["a", "é", "Ü.", "かな", "ế", "x,", " ", " ", " ", " ", "\u0085", " ", " ", " ", "　", "\n", "\x1f"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(4000)] + [" ", None, ""]
    library = Tokenizer.from_file(path)
    want = [np.array(library.encode(t or "", add_special_tokens=False).ids, np.uint32).tobytes() for t in texts]
    assert WordEncoder(path, keeps_spaces).encode(texts) == want


def test_case_and_signs_share_the_lookup_of_a_word():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, library = WordEncoder(path, keeps_spaces=False), Tokenizer.from_file(path)
    texts = ["a Été, ÉTÉ (été) été", "A été! Été"]
    want = [np.array(e.ids, np.uint32).tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == want
    assert sum("t" in word for word in encoder.known.to_pylist()) == 2  # with and without a space before it
    rng = random.Random(6)
    parts = [*"aIKsSÉéßÀÞþÿŸ×÷ªµ'.,<=|1 ", "\u0301", "\u0307", "\u0323", "\u0338", "'S", "'ll", "İ", "Σ", "क़", "<|ENDOFTEXT|>", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(20_000)]
    want = [np.array(e.ids, np.uint32).tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, encoder.encode(texts), want, strict=True) if a != b] == []
