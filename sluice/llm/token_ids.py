"""Token ids of whole texts by a tokenizer file, with repeated words looked up instead of encoded again."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: ASCII bytes that are white space to Python or to a tokenizer, and first bytes of wider white space.
_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_WIDE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: Marks that both kinds of tokenizer cut off after a letter.
_MARKS = frozenset(".,")
#: For tokenizers that drop white space and case: each byte in lower case, with line ends as spaces.
_FOLDED = np.frombuffer(bytes(range(256)).lower().replace(b"\n", b" "), np.uint8)
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
#: These never share a token with a letter; an apostrophe may.
_SIGN = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'))
_KNOWN = 1_000_000
#: A lookup reads all known words, so they are at most so many times the words looked up.
_KNOWN_PER_WORD = 20
_JOINED = 500
_encoders: dict[tuple[str, bool], WordEncoder] = {}


def _latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to letters of Latin-1, those of ASCII in lower case only."""
    letter = _LETTER[data]
    # Letters beyond ASCII are 0xC3 and a second byte, but for two signs.
    second = np.flatnonzero(data == 0xC3) + 1
    second = second[(data[second] != 0x97) & (data[second] != 0xB7)]
    letter[second - 1] = letter[second] = True
    return letter


def _fold(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text with Latin-1 letters in lower case, and where a word starts: at a space, or where a letter meets a sign."""
    # A capital I with a mark of its own may become a dotted one, whose lower case is two characters.
    dotted = np.flatnonzero((data[:-1] == ord("I")) & (data[1:] >= 0xCC))
    data = _FOLDED[data]
    data[dotted] = ord("I")
    letter, sign = _latin_letters(data), _SIGN[data]
    second = np.flatnonzero(data == 0xC3) + 1
    data[second[letter[second] & (data[second] < 0x9F)]] += 32
    starts = data == 32
    starts[1:] |= letter[:-1] & sign[1:] | sign[:-1] & letter[1:]
    return data, starts


def _content(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, with the end of the last, and the bytes of all."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]
    return offsets, np.frombuffer(words.buffers()[2] or b"", np.uint8)[: offsets[-1]]


class WordEncoder:
    """Encodes texts as 32-bit little-endian ids, as the tokenizer does with the whole text.

    ``keeps_spaces`` is for byte-level vocabularies, whose tokens hold the space before a word; others
    drop white space and case, and part letters from signs.  The words met last stay in memory, at most
    ``_KNOWN`` of them.  Texts that hold a marker of the vocabulary are encoded whole.
    """

    def __init__(self, path: str, keeps_spaces: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_spaces = keeps_spaces
        self.markers = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        # By these tokens the words of a joined string can be told apart: the first of each word, or its last.
        self.borders = np.array([t.startswith("\u0120") if keeps_spaces else t.endswith("</w>") for t in tokens])
        self._forget()
        # Lower-case words of Latin letters need no normalizing and no search for their ends.
        self.latin = Tokenizer(self.tokenizer.model)
        self.latin.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])

    def _forget(self) -> None:
        self.known, self.known_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _is_plain(self, word: str) -> bool:
        """Whether the word has one border token, among any neighbours of its kind."""
        bare = word[1:] if word[0] == " " else word
        if self.keeps_spaces:
            return len(bare) == len(word) - 1 > 0 and " " not in bare and not bare[0].isspace() and not bare[-1].isspace()
        return bare.isalpha() and (bare.isascii() or len(bare.lower()) == len(bare))

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_latin(self, words: pa.Array) -> pa.Array:
        """Encode words of lower-case Latin letters, each with a space before it, as they stand one after another."""
        offsets, data = _content(words)
        texts = [data[i:j].tobytes().decode() for i, j in zip(offsets[:-1:_JOINED], [*offsets[_JOINED:-1:_JOINED], offsets[-1]], strict=True)]
        ids = np.concatenate([np.array(self.latin.encode_batch_fast([t], add_special_tokens=False)[0].ids, np.uint32) for t in texts])
        ends = np.flatnonzero(self.borders[ids]) + 1
        if len(ends) != len(words):
            return self._encode_new(words)
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(np.append(0, 4 * ends)), pa.py_buffer(ids)])

    def _encode_plain(self, words: list[str]) -> list[bytes]:
        """Encode plain words joined to one string, which costs far less than one call each."""
        joined = ("" if self.keeps_spaces else " ").join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        cuts = np.flatnonzero(self.borders[ids]) + (not self.keeps_spaces)
        if len(cuts) != len(words):
            return self._encode_whole(words)
        ends = 4 * (np.append(cuts[1:], len(ids)) if self.keeps_spaces else cuts)
        data, ends = ids.tobytes(), ends.tolist()
        return [data[i:j] for i, j in zip([0, *ends[:-1]], ends, strict=True)]

    def _encode_new(self, column: pa.Array) -> pa.Array:
        words = column.to_pylist()
        pointed = [w for w in words if w[-1:] in _MARKS and w[-2:-1].isalpha() and w[-2].isascii()]
        new = set(words).difference(pointed)
        new.update(w[:-1] for w in pointed)
        new.update(w[-1] for w in pointed)
        plain = [w for w in new if w and self._is_plain(w)]
        out = {}
        for encode, found, at_once in ((self._encode_plain, plain, _JOINED), (self._encode_whole, list(new.difference(plain)), 10_000)):
            for i in range(0, len(found), at_once):
                part = found[i : i + at_once]
                out.update(zip(part, encode(part), strict=True))
        for word in pointed:
            out[word] = out[word[:-1]] + out[word[-1]]
        return pa.array([out[w] for w in words], pa.large_binary())

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """The place of each distinct word among the known ones, after encoding those that are new."""
        if len(self.known) > min(_KNOWN, _KNOWN_PER_WORD * len(words)):
            self._forget()
        places = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(places < 0)
        latin = np.zeros(len(new), bool)
        if len(new) and not self.keeps_spaces:
            offsets, data = _content(words.take(pa.array(new)))
            others = np.add.reduceat(~_latin_letters(data), offsets[:-1], dtype=np.int64)
            latin = (data[offsets[:-1]] == 32) & (others == 1) & (np.diff(offsets) > 1)
        for chosen, encode in ((new[latin], self._encode_latin), (new[~latin], self._encode_new)):
            if len(chosen):
                found = words.take(pa.array(chosen))
                places[chosen] = len(self.known) + np.arange(len(chosen))
                self.known, self.known_ids = pa.concat_arrays([self.known, found]), pa.concat_arrays([self.known_ids, encode(found)])
        return places

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where texts start, and spaces inside them before which a tokenizer that keeps spaces always ends a token.

        That is a single one between two other characters.
        """
        starts = data == 32
        full = offsets[:-1][offsets[1:] > offsets[:-1]]
        if len(full):
            starts[full] = starts[np.append(full[1:], len(data)) - 1] = False
            at = np.flatnonzero(starts)
            before, after = data[at - 1], data[at + 1]
            apart = _SPACE[before] | _SPACE[after] | _WIDE[after]
            # White space beyond ASCII starts with one of a few bytes; other characters that do so are no place to break, either.
            far = np.flatnonzero(before > 127)
            apart[far] |= _WIDE[data[at[far] - 2]] | _WIDE[data[at[far] - 3]]
            starts[at[apart]] = False
        starts[full] = True
        return np.flatnonzero(starts)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty one."""
        marked = {i: t for i, t in enumerate(texts) if t and any(m in t for m in self.markers)}
        column = pa.array(["" if i in marked else t or "" for i, t in enumerate(texts)], pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[: len(texts) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        # Words follow one another without a gap: each has the space before it.
        if self.keeps_spaces:
            starts = self._word_starts(data, offsets)
        else:
            data, starts = _fold(data)
            starts[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
            starts = np.flatnonzero(starts)
        ends = np.append(starts, len(data))
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        places = self._look_up(words.dictionary)
        ids = self.known_ids.take(pa.array(places[words.indices.to_numpy()]))
        upto, every = np.frombuffer(ids.buffers()[1], np.int64)[: len(ids) + 1], memoryview(ids.buffers()[2] or b"")
        cuts = upto[np.searchsorted(starts, offsets)].tolist() if len(ids) else [0] * len(offsets)
        out = [bytes(every[i:j]) for i, j in zip(cuts, cuts[1:])]
        for i, whole in zip(marked, self._encode_whole(list(marked.values())), strict=True):
            out[i] = whole
        return out


def encoder(path: str, keeps_spaces: bool) -> WordEncoder:
    """The process's own encoder for a tokenizer file, kept from task to task."""
    key = path, keeps_spaces
    if key not in _encoders:
        _encoders[key] = WordEncoder(*key)
    return _encoders[key]
