"""Token ids of whole texts, with repeated words encoded once per worker.

Both kinds of vocabulary never merge across an ASCII space that stands before
a visible character, so a text is cut there and each distinct piece is encoded
once.  The result equals encoding the whole text.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

from plenaria.llm.batches import kept

MOST_KEPT_PIECES = 250_000
LONGEST_KEPT_PIECE = 64

# A space before white space or the end: there the byte-level split looks ahead.
_LOOKS_AHEAD = re.compile(r" (?:\s|\Z)")
# Stands between pieces that are encoded together where spaces leave no trace.
_BETWEEN = "\x01"
# Marks a text's first piece, the only one without a space before it.
_FIRST = "\x02"


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        # Texts that hold one of these are encoded whole.
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._spaces_matter = self._ids(["a b"])[0].size != self._ids(["a  b"])[0].size
        # With spaces, every piece but a text's first starts with the only token that begins with a space.
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._opens = np.zeros(size, bool)
        if self._spaces_matter:
            space = self._tokenizer.id_to_token(int(self._ids([" "])[0][0]))
            self._opens[[n for token, n in self._tokenizer.get_vocab().items() if token.startswith(space)]] = True
        else:
            self._opens[self._ids([_BETWEEN])[0]] = True
        # Pieces in use, and those in use before the last change of generation.
        self._kept: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Encode pieces in one go and tell them apart by the tokens that open them."""
        if self._spaces_matter:
            plain = [piece for piece in pieces if piece.startswith(_FIRST)]
            joined = [piece for piece in pieces if not piece.startswith(_FIRST)]
            text = "".join(" " + piece for piece in joined)
        else:
            plain = [piece for piece in pieces if _BETWEEN in piece]
            joined = [piece for piece in pieces if _BETWEEN not in piece]
            text = "".join(f"{_BETWEEN} {piece} " for piece in joined)
        found = {piece: ids.tobytes() for piece, ids in zip(plain, self._ids([piece.removeprefix(_FIRST) for piece in plain]))}
        ids = self._ids([text])[0]
        bounds = np.append(np.flatnonzero(self._opens[ids]), len(ids)) * 4
        data, skip = ids.tobytes(), 0 if self._spaces_matter else 4
        found.update((p, data[a + skip : b]) for p, a, b in zip(joined, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes, four per id."""
        cut: list[list[str]] = []
        whole: dict[int, str] = {}
        for row, text in enumerate(texts):
            alone = any(token in text for token in self._special)
            if alone or self._spaces_matter and (_LOOKS_AHEAD.search(text) or _FIRST in text):
                whole[row] = text
                cut.append([])
                continue
            pieces = text.split(" ")
            if self._spaces_matter:
                pieces[0] = _FIRST + pieces[0]
            cut.append(pieces)
        used = set().union(*cut)
        if len(self._kept) + len(used) > MOST_KEPT_PIECES:
            self._kept, self._older = {}, self._kept
        known = self._kept
        used.difference_update(known)
        again = used & self._older.keys()
        known.update((piece, self._older[piece]) for piece in again)
        fresh = list(used - again)
        known.update(self._encode_pieces(fresh))
        out = [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
        for row, ids in zip(whole, self._ids(list(whole.values()))):
            out[row] = ids.tobytes()
        for piece in fresh:
            if len(piece) > LONGEST_KEPT_PIECE:
                del known[piece]
        return out


def encoder(vocabulary: str) -> Encoder:
    """The worker process's encoder, with the pieces that it has met in earlier tasks."""
    return kept(Encoder, vocabulary)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text; it travels to the tasks, which need not see the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
