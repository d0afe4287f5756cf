"""Labelled examples for the secret scan: random keys in public formats, and long runs that only look like keys.

All of them are drawn at random, so none is a real credential.  A fixed seed gives the same examples, and
so the same scanner, whatever table is scanned.
"""

from __future__ import annotations

from collections.abc import Callable, Container

import numpy as np

UPPER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
LETTERS = UPPER + UPPER.lower()
ALNUM, BASE64, URL_SAFE = LETTERS + DIGITS, LETTERS + DIGITS + "+/", LETTERS + DIGITS + "_-"

#: Public key formats: a fixed start, then so many random characters of an alphabet.
KEY_FORMATS = {
    "code host": ("ghp_", ALNUM, 36, 36), "code host, fine-grained": ("github_pat_", ALNUM + "_", 82, 82), "repository": ("glpat-", URL_SAFE, 20, 20),
    "packages": ("npm_", ALNUM, 36, 36), "payments": ("sk_live_", ALNUM, 24, 99), "maps": ("AIza", URL_SAFE, 35, 35), "chat": ("xoxb-", DIGITS + "-" + ALNUM, 40, 56),
    "model": ("sk-", ALNUM, 32, 48), "cloud secret": ("", BASE64, 40, 40), "random letters and digits": ("", ALNUM, 20, 64), "signed token": ("eyJ", URL_SAFE, 60, 200),
    "private key line": ("", BASE64, 64, 64), "upper-case key": ("", UPPER + DIGITS, 24, 40), "padded": ("", BASE64, 43, 43),
}
#: Text around a run.  Either label meets all of them, secrets more often the first half.
BEFORE = ["key: ", "Authorization: Bearer ", "export KEY=", '"value": "', "credentials ", "login with ", " ", "see ", "\n", "", "https://example.org/", "number ", "file ", "(", "the ", "id="]
AFTER = ["\n", '"', "", " ", '",\n', ";", " and ", ".", ", ", ")", "/", " is ", ".html", "?", ": "]
SYLLABLES = ("an be ch de er en fo ga he in ion ja ka lo ment na ou pre qu re st ter th tion un ver wo xi zen ing ed al ic ous ber gen heit keit lich schaft "
             "ando mente cion eau eux aire ette oire schiff fahrt dampf gesell pf ein kraft werk strass knecht schw gpf chts str thr spr cks ght "
             "wissen bund rechts versicher lungs ck zw mpl nst").split()


def _word(rng: np.random.Generator, least: int = 2, most: int = 5) -> str:
    return "".join(rng.choice(SYLLABLES, rng.integers(least, most)))


def _grown(make: Callable[[], str], joint: str = "", least: int = 16) -> str:
    out = make()
    while len(out) < least:
        out += joint + make()
    return out


def _groups(rng: np.random.Generator, letters: str, sizes: tuple[int, ...], joint: str = "-") -> str:
    return joint.join("".join(rng.choice(list(letters), n)) for n in sizes)


#: Long runs that are no secrets.
LOOKALIKES: dict[str, Callable[[np.random.Generator], str]] = {
    "number": lambda r: _groups(r, DIGITS, (int(r.integers(16, 40)),)),
    "grouped number": lambda r: _groups(r, DIGITS, [(4, 4, 4, 4), (3, 1, 4, 6, 1), (2, 4, 7, 4)][r.integers(3)]),
    "date and time": lambda r: _groups(r, DIGITS, (4, 2, 2), "-") + "T" + _groups(r, DIGITS, (2, 2, 4), "-"),
    "record id": lambda r: _groups(r, "0123456789abcdef", (8, 4, 4, 4, 12)),
    "long word": lambda r: _grown(lambda: _word(r)),
    "capitalised word": lambda r: _grown(lambda: _word(r)).capitalize(),
    "very long word": lambda r: _grown(lambda: _word(r), least=int(r.integers(20, 50))).capitalize(),
    "upper-case word": lambda r: _grown(lambda: _word(r)).upper(),
    "joined name": lambda r: _grown(lambda: _word(r).capitalize()),
    "snake name": lambda r: _grown(lambda: _word(r), "_"),
    "page title": lambda r: _grown(lambda: _word(r), "-"),
    "folder": lambda r: _grown(lambda: _word(r), "/") + "/" + str(r.integers(1, 3000)),
    "numbered file": lambda r: _word(r).upper() + "_" + _groups(r, DIGITS, (8, 6), "_"),
    "rule": lambda r: str(r.choice(list("-=_+/"))) * int(r.integers(16, 80)),
    "repeated letter": lambda r: str(r.choice(list(ALNUM))) * int(r.integers(16, 80)),
}


def _key(rng: np.random.Generator, kind: str) -> str:
    start, letters, least, most = KEY_FORMATS[kind]
    return start + "".join(rng.choice(list(letters), rng.integers(least, most + 1))) + "=" * (kind == "padded")


def labelled_windows(each: int = 220, seed: int = 7, without: Container[str] = ()) -> tuple[list[tuple[str, str, str]], np.ndarray, list[str]]:
    """(windows, labels, kinds): ``each`` examples per kind as text before, run and text after; 1 stands for a secret.

    Kinds in ``without`` are left out, to test a scanner on formats that it has not seen.
    """
    rng = np.random.default_rng(seed)
    windows, labels, kinds = [], [], []
    for secret, names in ((True, KEY_FORMATS), (False, LOOKALIKES)):
        for kind in names:
            if kind in without:
                continue
            for _ in range(each):
                run = _key(rng, kind) if secret else LOOKALIKES[kind](rng)
                usual = rng.random() < 0.4
                choices = (BEFORE[: len(BEFORE) // 2] if secret else BEFORE[len(BEFORE) // 2 :]) if usual else BEFORE
                words = " ".join(_word(rng) for _ in range(rng.integers(0, 6)))
                windows.append((f"{words} {rng.choice(choices)}", run, f"{rng.choice(AFTER)}{words}"))
                labels.append(secret)
                kinds.append(kind)
    return windows, np.array(labels, np.float32), kinds
