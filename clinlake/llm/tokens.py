"""Token codes of texts through caches of pre-tokens.

Tokenizers split a text into pre-tokens and encode each on its own, so the
codes of a frequent piece need to be worked out only once.  ``PieceCodes``
cuts a text at spaces, looks the chunks up, splits unknown chunks into
pre-tokens, and leaves only unknown pre-tokens to the tokenizers library.
Texts in which a cut at a space could change the result (runs of white space
before a space, added special tokens) are encoded whole by the library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

#: Pre-tokens, and chunks between spaces, that a worker keeps; later ones are
#: encoded again.
CACHED_PIECES = 800_000
CACHED_CHUNKS = 400_000

# Pre-tokens of chunks made of these characters only, where every Unicode
# version agrees what is a letter and what is white space.
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f"[ \n!-~À-ÿ]*")
_SPACED = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[0-9]+| ?[^ \n0-9{_LETTER}]+|\s+(?!\S)|\s+")
_UNSPACED = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[0-9]|[^ \n0-9{_LETTER}]+")
# White space other than spaces and line breaks, and the mark of a first chunk.
_ODD_SPACE = re.compile(r"[\x00\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200d\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]")
_FIRST = "\x00"

# Byte-level vocabularies write each byte as one printable character: printable
# Latin-1 characters stand for themselves, the others for 256, 257, ...
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, which is broadcast to the executors."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def load_tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceCodes:
    """``value(ids)`` of every text, for values that add up over pre-tokens.

    ``spaced``: whether the tokenizer keeps white space in its pre-tokens.
    ``known``: values of frequent pre-tokens, looked up before the caches.
    """

    def __init__(self, tokenizer, spaced: bool, value: Callable[[list[int]], object], join: Callable[[Iterable], object],
                 known: dict[str, object] | None = None):
        self.tokenizer, self.spaced, self.value, self.join = tokenizer, spaced, value, join
        self.known = known or {}
        self.pieces: dict[str, object] = {}
        self.chunks: dict[str, object] = {}
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.pattern = _SPACED if spaced else _UNSPACED

    def _encode(self, texts: list[str]) -> list[object]:
        return [self.value(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_piece(self, piece: str) -> object:
        """A single pre-token goes straight to the vocabulary's merges."""
        if piece.isalpha() and piece.isascii():
            pass
        elif piece[0] == " " and piece.isascii() and "\n" not in piece:
            piece = piece.replace(" ", "\u0120")
        else:
            piece = piece.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return self.value([t.id for t in self.tokenizer.model.tokenize(piece)])

    def _cut(self, text: str) -> list[str] | None:
        """The chunks of a text, or None where it must be encoded whole."""
        if any(s in text for s in self.special):
            return None
        if not self.spaced:
            return text.replace("\n", " ").split(" ")
        if "  " in text or "\n " in text or not text.replace("\n", "").isprintable() and _ODD_SPACE.search(text):
            return None
        chunks = text.split(" ")
        chunks[0] = _FIRST + chunks[0]  # the only one without a space before it
        return chunks

    def _learn(self, chunks: set[str]) -> dict[str, object]:
        """Values of chunks that are not cached yet."""
        values, odd = {}, []
        for chunk in chunks:
            real = chunk if not self.spaced else chunk[1:] if chunk[:1] == _FIRST else " " + chunk
            if not _PLAIN.fullmatch(real):
                odd.append((chunk, real))
                continue
            parts = []
            for piece in self.pattern.findall(real if self.spaced else real.lower()):
                found = self.known.get(piece)
                if found is None:
                    found = self.pieces.get(piece)
                if found is None:
                    found = self._encode_piece(piece)
                    if len(self.pieces) < CACHED_PIECES:
                        self.pieces[piece] = found
                parts.append(found)
            values[chunk] = self.join(parts)
        if odd:
            values.update(zip([c for c, _ in odd], self._encode([r for _, r in odd])))
        if len(self.chunks) < CACHED_CHUNKS:
            self.chunks.update(values)
        return values

    def of(self, texts: list[str]) -> list[object]:
        out, look = [], self.chunks.get
        for text in texts:
            chunks = self._cut(text)
            if chunks is None:
                out += self._encode([text])
                continue
            values = list(map(look, chunks))
            if None in values:
                fresh = self._learn({c for c, v in zip(chunks, values) if v is None})
                values = [fresh[c] if v is None else v for c, v in zip(chunks, values)]
            out.append(self.join(values))
        return out


def text_groups(texts: list[str], limit: int = 4_000_000) -> Iterable[list[str]]:
    """Consecutive texts of about ``limit`` characters together."""
    group, size = [], 0
    for t in texts:
        group.append(t)
        size += len(t)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group
