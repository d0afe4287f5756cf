"""The secret scan on key formats and lookalikes that its network has not seen; all keys are drawn at random for the test."""

import numpy as np

from sluice.llm import secrets
from sluice.llm.labelled_keys import labelled_windows


def test_unseen_formats_are_told_from_unseen_lookalikes():
    hidden = {"repository", "packages", "maps", "random letters and digits", "grouped number", "snake name", "joined name"}
    scanner = secrets.train(*labelled_windows(without=hidden)[:2])
    windows, labels, kinds = labelled_windows(seed=99)
    found = scanner.scores(windows) >= scanner.threshold
    assert found[labels > 0].mean() > 0.95 and found[labels == 0].mean() < 0.03
    new = np.array([k in hidden for k in kinds])
    assert found[new & (labels > 0)].mean() > 0.9 and found[new & (labels == 0)].mean() < 0.1


def test_keys_in_texts_are_found_whatever_surrounds_them():
    key = "ghp_" + "a8Kq2LzX0pWv7Rt5Yc3Nf9Bd1Hs6Jm4Gu2Qe"  # made up
    texts = [f"Use {key} to log in", f'{{"auth": "{key}"}}', "call 4921 8832 1234 9921 or 4921883212349921", "die Donaudampfschifffahrtsgesellschaft fährt", None,
             "see https://example.org/articles/a-long-title-of-many-words"]
    found = secrets.find_all(texts, secrets.default_scanner())
    assert [[t[f.start : f.end] for f in fs] for t, fs in zip(texts, found, strict=True)] == [[key], [key], [], [], [], []]
