"""Fast exact token ids of whole texts with the tokenizers library, for use inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words whose ids each Python worker remembers; later new words are encoded again for each portion of texts.
REMEMBERED_WORDS = 800_000

#: New words encoded as one text.
WORDS_PER_CALL = 100

#: Bytes of text encoded at a time, or one text if it is longer.
PORTION_BYTES = 1 << 24


def _bytes_in(values) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


_SPACE, _STOP, _LETTER = _bytes_in(b" \t\n\r"), _bytes_in(b".,"), _bytes_in(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_ACCENTED = _bytes_in({*range(0x80, 0xC0)} - {0x97, 0xB7})  # second bytes of the letters from U+00C0 to U+00FF

#: First two of the three bytes of wide spaces and their neighbours.
_WIDE_SPACES = (0xE19A, 0xE280, 0xE281, 0xE380)


def portions(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about PORTION_BYTES of text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype="i8")
    cuts = np.flatnonzero(np.diff(size // PORTION_BYTES)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
        if a < b:
            yield batch.slice(a, b - a)


def split_words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All texts' words in turn, with the white space before them, and where each text starts and ends among these.

    Texts are cut where white space follows another character, and before a full stop or comma between a letter
    and such a place. Unusual white space is never cut from what follows it.
    """
    offsets = np.frombuffer(texts.buffers()[1], "<i8", len(texts) + 1, 8 * texts.offset)
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, "i8")
    data, offsets = np.frombuffer(texts.buffers()[2], "u1", last - first, first), offsets - first
    before = lambda places, k: data[np.maximum(places - k, 0)]
    control = data <= 0x20
    ends = np.flatnonzero(control[1:] & ~control[:-1]) + 1
    ends = ends[_SPACE[data[ends]]]
    foreign = ends[data[ends - 1] >= 0x80]
    wide = foreign[(before(foreign, 2) == 0xC2) | np.isin(before(foreign, 3).astype("i4") << 8 | before(foreign, 2), _WIDE_SPACES)]
    cut = np.zeros(len(data) + 1, bool)
    cut[ends] = True
    cut[wide] = False
    cut[offsets] = True
    ends = np.concatenate([ends, offsets[1:]])
    letter = _LETTER[before(ends, 2)] | (_ACCENTED[before(ends, 2)] & (before(ends, 3) == 0xC3))
    cut[np.maximum(ends - 1, 0)[_STOP[before(ends, 1)] & letter]] = True
    cuts = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype("<i8")), pa.py_buffer(data))
    return words, np.searchsorted(cuts, offsets)


class TextEncoder:
    """Encodes texts word by word and remembers each word's ids.

    Both kinds of tokenizer handled here (``lower``-casing ones that drop white space, and byte-level
    ones that join a space to the next word) always start a new token where :func:`split_words` cuts,
    so a text's ids are those of its words in turn. Texts with special tokens are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.drops_space = self.tokenizer.encode("a  b", add_special_tokens=False).ids == self.tokenizer.encode(
            "a b", add_special_tokens=False).ids
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that only a word's last token has, or only its first
        self.edge[[i for t, i in vocabulary.items() if (t.endswith("</w>") if self.drops_space else t.startswith("Ġ"))]] = True
        self.known = pa.array([], pa.large_string())
        self.lengths, self.ids = np.empty(0, "i8"), np.empty(0, "<u4")  # of the known words in turn

    def each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has, and the ids of all, without working out where each token lies."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([len(x) for x in found], "i8"), np.array([i for x in found for i in x], "<u4")

    def encode_words(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Like :meth:`each` for words of a space and letters, many of which are encoded as one text."""
        found = []
        for k in range(0, len(words), WORDS_PER_CALL):
            part = words[k : k + WORDS_PER_CALL]
            _, ids = self.each(["".join(part)])
            edges = np.flatnonzero(self.edge[ids])
            if len(edges) == len(part):
                found.append((np.diff(edges, prepend=-1) if self.drops_space else np.diff(edges, append=len(ids)), ids))
            else:  # some letters are more than letters in lower case, which makes another token
                found.append(self.each(part))
        return found

    def look_up(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For distinct words: each one's place in a list of words, and the lengths and ids of that list."""
        new = words.filter(pc.index_in(words, value_set=self.known).is_null())
        plain = pc.match_substring_regex(new, r"^ \pL+$")
        plain, other = new.filter(plain), new.filter(pc.invert(plain))
        found = [(self.lengths, self.ids), *self.encode_words(plain.to_pylist()), self.each(other.to_pylist())]
        known = pa.concat_arrays([self.known, plain, other])
        lengths, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        if len(new) and len(self.known) < REMEMBERED_WORDS:
            self.known, self.lengths = known[:REMEMBERED_WORDS], lengths[:REMEMBERED_WORDS]
            self.ids = ids[: self.lengths.sum()]
        return pc.index_in(words, value_set=known).to_numpy(zero_copy_only=False), lengths, ids

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null is an empty text."""
        texts = pc.fill_null(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string()), "")
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        words, bounds = split_words(pc.if_else(pa.array(whole), "", texts) if whole.any() else texts)
        coded = words.dictionary_encode()
        places, lengths, ids = self.look_up(coded.dictionary)
        place = places[coded.indices.to_numpy()]
        length = lengths[place]
        ends = np.cumsum(length)
        shift = np.cumsum(lengths)[place] - ends  # from a word's ids in the texts to those in the list
        all_ids = ids[np.repeat(shift, length) + np.arange(length.sum())]
        bounds = np.concatenate([[0], ends])[bounds].tolist()
        encoded = [all_ids[a:b].tobytes() for a, b in pairwise(bounds)]
        for k in np.flatnonzero(whole).tolist():
            encoded[k] = self.each([texts[k].as_py()])[1].tobytes()
        return encoded


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python worker."""
    return TextEncoder(path)


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
