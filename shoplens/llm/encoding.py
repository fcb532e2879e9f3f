"""Token ids of whole texts, with the words that a worker process has met kept encoded.

Most words of a corpus are repeats, and encoding a new one costs many times a lookup. A
slice of texts is cut into pieces with a few vector operations, each distinct piece is
looked up or encoded once, and the ids are gathered. The store of encoded pieces outlives
a task: all tasks of one Python worker share it. It has two halves of bounded
size. When the newer one is full, the older one goes and pieces still in use move over,
so common ones stay.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoplens.llm.text import LOWER, SLICE_BYTES, SPACED, Words, buffer

#: Array type codes of little-endian ids of 2 and 4 bytes.
CODES = {"<u2": "H", "<u4": "I"}
#: Bytes of one half of the store; a piece is taken to need ENTRY_BYTES besides its own.
HALF_BYTES, ENTRY_BYTES = 64 << 20, 150

_BYTES = np.arange(256)
_SOLID = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_SOLID & (_BYTES != ord("'"))
#: The first byte of the letters from U+00C0 to U+00FF, and the second bytes there that are no letters.
_LATIN, _SIGNS = 0xC3, (0x97, 0xB7)


def id_type(tokenizer_json: str, *others: int) -> str:
    """The narrowest type that holds the vocabulary's ids and ``others``."""
    size = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    return "<u2" if max(size - 1, *others) < 1 << 16 else "<u4"


class Pieces(Words):
    """Words, cut once more between a letter or digit and ASCII punctuation, where the tokenizer cuts too.

    An apostrophe stays with its neighbours, since ``'s`` is a unit, and so does any character
    that could combine with punctuation.
    """

    def __init__(self, column: pa.Array):
        raw, self.offsets = buffer(column)
        self.text = text = LOWER[raw]
        inside, mark, solid_start = SPACED[text], _MARK[text], _SOLID[text]
        letter = (text[:-1] == _LATIN) & ~np.isin(text[1:], _SIGNS)
        solid_end = solid_start.copy()
        solid_start[:-1] |= letter
        solid_end[1:] |= letter
        cut = np.ones(len(text) + 1, bool)  # before each byte, and behind the last
        cut[1:-1] = (mark[:-1] & solid_start[1:]) | (solid_end[:-1] & mark[1:]) | ~inside[:-1] | ~inside[1:]
        cut[self.offsets] = True
        self.starts = np.flatnonzero(inside & cut[:-1])
        self.ends = np.flatnonzero(inside & cut[1:]) + 1
        self.rows = np.searchsorted(self.starts, self.offsets)
        self.hashes = self._hash(inside)


class WordEncoder:
    """Encodes texts piece by piece, if the tokenizer ignores case and white space and splits letters from punctuation.

    Texts with an added token in them, and all texts of other tokenizers, are encoded whole.
    """

    def __init__(self, tokenizer_json: str, kind: str, half_bytes: int = HALF_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer, self.kind, self.half_bytes = Tokenizer.from_str(tokenizer_json), np.dtype(kind), half_bytes
        self.code, self.known, self.earlier, self.size = CODES[kind], {}, {}, 0
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        parts = ["abcdefghijklm", "!?", "nopqrstuvwxyz", "9"]
        self.by_piece = self._whole("ABCDEFGHIJKLM!?nopqrstuvwxyz \n9") == b"".join(map(self._of_model, parts))

    def pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def _whole(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _of_model(self, piece: str) -> bytes:
        return self.pack([token.id for token in self.tokenizer.model.tokenize(piece)])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; none for a null or empty one."""
        if len(texts) == 1 and len(text := texts[0].as_py() or "") > SLICE_BYTES:
            return [b"".join(code for part in _parts(text) for code in self._encode(pa.array([part])))]
        return self._encode(texts)

    def _encode(self, texts: pa.Array) -> list[bytes]:
        whole = np.full(len(texts), not self.by_piece)
        for token in self.added:
            whole |= pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)
        out = self._by_piece(texts) if self.by_piece else [b""] * len(texts)
        for row in np.flatnonzero(whole):
            out[row] = self._whole(texts[int(row)].as_py() or "")
        return out

    def _by_piece(self, texts: pa.Array) -> list[bytes]:
        pieces = Pieces(texts)
        _, first, which = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        text = pieces.text.tobytes()
        codes = self._codes([text[a:b] for a, b in zip(pieces.starts[first].tolist(), pieces.ends[first].tolist())])
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // self.kind.itemsize
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        at = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], sizes[which])
        ids = np.frombuffer(b"".join(codes), self.kind)[at].tobytes()
        bounds = (ends[pieces.rows] * self.kind.itemsize).tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def _codes(self, pieces: list[bytes]) -> list[bytes]:
        if self.size > self.half_bytes:
            self.known, self.earlier, self.size = {}, self.known, 0
        known, hard = self.known, []
        new = [piece for piece in pieces if piece not in known]
        self.size += sum(map(len, new)) + ENTRY_BYTES * len(new)
        for piece in new:
            if piece in self.earlier:
                known[piece] = self.earlier[piece]
            elif piece.isalpha():  # of ASCII letters alone
                known[piece] = self._of_model(piece.decode())
            else:
                hard.append(piece)
        for start in range(0, len(hard), 256):
            some = hard[start:start + 256]
            known.update(zip(some, map(self.pack, self._together([piece.decode() for piece in some]))))
        return [known[piece] for piece in pieces]

    def _together(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece, from one encoding of all: a token belongs to the piece it starts in."""
        code = self.tokenizer.encode(" ".join(pieces), add_special_tokens=False)
        ends = np.cumsum([len(piece) + 1 for piece in pieces])
        tokens, ids = np.searchsorted([start for start, _ in code.offsets], ends).tolist(), code.ids
        return [ids[a:b] for a, b in zip([0, *tokens], tokens)]


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that end before a space."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, kind: str) -> WordEncoder:
    """The encoder of this worker process."""
    return WordEncoder(tokenizer_json, kind)
