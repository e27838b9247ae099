"""Token ids of texts by a tokenizer file, fast enough for whole corpora."""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words kept with their ids; beyond these, only the words of the last texts stay.
KEPT = 600_000
#: Words that the tokenizer gets at a time.
LINES = 50

_BYTES = np.arange(256)
_LETTERS = (_BYTES | 32 >= ord("a")) & (_BYTES | 32 <= ord("z"))
_VISIBLE = (_BYTES > ord(" ")) & (_BYTES < 127)
_SPACES = np.isin(_BYTES, list(b" \t\n\r"))
#: First bytes of characters of two bytes, none of which is white space.
_TWO = (_BYTES >= 0xC3) & (_BYTES <= 0xDF)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of UTF-8 text before which a byte-level BPE tokenizer surely cuts,
    whatever stands around: white space after a visible character, a mark or digit after a
    letter, and a visible character after a single line break."""
    letter, visible, space = _LETTERS[data], _VISIBLE[data], _SPACES[data]
    ends = visible.copy()
    ends[1:] |= _TWO[data[:-1]]
    starts = np.zeros(len(data), bool)
    starts[1:] = (ends[:-1] & space[1:]) | (letter[:-1] & visible[1:] & ~letter[1:])
    starts[2:] |= ends[:-2] & (data[1:-1] == ord("\n")) & visible[2:]
    return starts


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, word by word.

    Such a tokenizer first cuts a text into words, each with the space before it, so the ids
    of a text are those of its words in a row.  Texts repeat most of their words, and the ids
    of those are kept.  Where a cut depends on what stands around, the text stays together
    as one word.  Strings that look like special tokens are ordinary text.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each Spark task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size()
        (self.line_break,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _encode(self, texts: Sequence[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in encoded]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit integers; NULL has none."""
        column = pc.fill_null(pa.array(texts, pa.large_string()), "")
        if not pc.any(pc.greater(pc.binary_length(column), 0)).as_py():
            return [b""] * len(column)
        ends, data = _offsets_and_bytes(column)
        starts = word_starts(data)
        starts[ends[:-1][np.diff(ends) > 0]] = True
        at = np.append(np.flatnonzero(starts), len(data))
        words = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data))
        # known words come first in the dictionary, then the new ones
        coded = pa.chunked_array([self.words, words]).dictionary_encode().chunks[-1]
        new = coded.dictionary.slice(len(self.words))
        self.words, self.ids = coded.dictionary, pa.concat_arrays([self.ids, self._learn(new)])
        cuts, ids = _offsets_and_bytes(self.ids.take(coded.indices))
        if len(self.words) > KEPT:
            used = np.zeros(len(self.words), bool)
            used[coded.indices.to_numpy()] = True
            self.words, self.ids = self.words.filter(used), self.ids.filter(used)
        cuts = cuts[np.searchsorted(at, ends)].tolist()
        return [ids[start:end].tobytes() for start, end in pairwise(cuts)]

    def _learn(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Ids of each of ``words``.  Those of visible characters after at most one space are
        encoded as lines of longer texts, since a line break is then a token of its own."""
        plain = pc.match_substring_regex(words, "^ ?[!-~\u00c0-\u07ff]+$").to_numpy(zero_copy_only=False)
        nothing, line_break = pa.array(["", "\n"], pa.large_string())
        lines = pc.binary_join_element_wise(words.filter(plain), nothing, line_break)
        ends, data = _offsets_and_bytes(lines)
        groups = pairwise([*ends[:-1:LINES].tolist(), len(data)])
        ids = np.frombuffer(b"".join(self._encode([str(data[a:b], "utf-8") for a, b in groups])), np.uint32)
        breaks = ids == self.line_break
        cuts = np.append(0, np.flatnonzero(breaks) - np.arange(len(lines))) * 4
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(ids[~breaks])]
        found = pa.Array.from_buffers(pa.large_binary(), len(lines), buffers)
        others = pa.array(self._encode(words.filter(~plain).to_pylist()), pa.large_binary())
        place = np.where(plain, np.cumsum(plain) - 1, len(lines) + np.cumsum(~plain) - 1)
        return pa.concat_arrays([found, others]).take(pa.array(place))


def _offsets_and_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the values of a large string or binary ``column`` begin and end, and their bytes."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not data or ends[0] == ends[-1]:
        return ends - ends[0], np.empty(0, np.uint8)
    return ends - ends[0], np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this worker process."""
    return WordEncoder(path)


def groups_of(texts: list[str | None], characters: int = 8_000_000):
    """Slices of ``texts`` of about ``characters`` each, whole texts only."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield start, at + 1
            start, size = at + 1, 0
    if start < len(texts):
        yield start, len(texts)
