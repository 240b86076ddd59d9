"""Token ids from a tokenizer file, with the ids of frequent pieces kept between batches.

A text is cut where the tokenizer can never join characters across the cut, so encoding the
pieces one by one gives the ids of the whole text. Most pieces repeat: each distinct piece of
a batch is looked up once, and only new ones go through the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_DOUBLE_SPACE = r"\s\s|[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_SEPARATOR = "<|endoftext|>"
SLICE_BYTES = 1 << 22  # texts whose pieces are looked up together, one at least
_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|$&%*#]*)")


def _byte_characters() -> dict[int, str]:
    """How byte-level models spell the letters above and a space: printable bytes as the character of that
    number, the others as characters from 256 on, in ascending order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    spelling = {b: chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)}
    return {c: "".join(spelling[b] for b in chr(c).encode()) for c in (32, *range(128, 256))}


_SPELLING = _byte_characters()


def pieces_with_space(texts: pa.Array) -> tuple[pa.Array, np.ndarray, bool]:
    """Pieces for byte-level tokenizers that join a space to the word after it: a cut before
    each space with other characters on both sides. Returns the pieces without that space, the
    number of pieces per text, and whether all but the first of a text have the space."""
    plain = pc.split_pattern(texts, " ")
    irregular = np.flatnonzero(pc.match_substring_regex(texts, _DOUBLE_SPACE).to_numpy(zero_copy_only=False))
    if len(irregular):
        lists = plain.to_pylist()
        for i in irregular.tolist():
            lists[i] = _SINGLE_SPACE.split(texts[i].as_py())
        plain = pa.array(lists, pa.list_(pa.string()))
    counts = pc.list_value_length(plain).to_numpy()
    return plain.flatten(), counts, True


def pieces_without_space(texts: pa.Array) -> tuple[pa.Array, np.ndarray, bool]:
    """Pieces for tokenizers that drop white space: the words."""
    words = pc.ascii_split_whitespace(texts)
    counts = pc.list_value_length(words).to_numpy()
    return words.flatten(), counts, False


def tokenizer_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Ids of whole texts, as the tokenizer gives them without special tokens of its own.

    The ids of at most ``most_pieces`` pieces are kept. When half of them are new, those not used since
    the last time go.
    """

    def __init__(self, path: str, split: Callable, most_pieces: int = 500_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._separator = self._tokenizer.token_to_id(_SEPARATOR)
        self._split = split
        self._most = most_pieces
        self._ids: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}
        self._signs: dict[str, bytes] = {"": b""}
        self._folds = self._whole("Größe") == self._whole("grÖße")
        self._direct = all(self._spell(word) == self._whole(word) for word in ("word", "Éa", "xqzßÿ", "Unusualness", "a"))

    def _whole(self, piece: str) -> bytes:
        return array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def _spell(self, word: str) -> bytes:
        """The ids of a word of letters, from the model alone."""
        word = word.lower() if self._folds else word
        if not word.isascii():
            word = word.translate(_SPELLING)
        elif word[0] == " ":
            word = _SPELLING[32] + word[1:]
        return array("I", [token.id for token in self._model.tokenize(word)]).tobytes()

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        if len(self._ids) > self._most // 2:
            self._ids, self._older = {"": b""}, self._ids
        found = list(map(self._ids.get, pieces))
        others = []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            piece = pieces[i]
            ids = self._older.get(piece)
            if ids is None:
                word = _WORD.fullmatch(piece) if self._direct else None
                if word is None:
                    others.append(i)
                    continue
                ids = self._spell(word[1]) + self._after_word(word[2])
            found[i] = self._ids[piece] = ids
        if others:
            learned = self._encode_new(list({pieces[i] for i in others}))
            self._ids.update(learned)
            for i in others:
                found[i] = learned[pieces[i]]
        return found

    def _after_word(self, signs: str) -> bytes:
        """The ids of signs after a letter, which are never joined to it."""
        if signs not in self._signs:
            if len(self._signs) > 10_000:
                self._signs = {"": b""}
            self._signs[signs] = self._whole(signs)
        return self._signs[signs]

    def _encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        """Encode many pieces in one call, with a special token between them."""
        alone = {p for p in pieces if self._separator is None or _SEPARATOR in p}
        out = {p: np.array(self._tokenizer.encode(p, add_special_tokens=False).ids, "<u4").tobytes() for p in alone}
        pieces = [p for p in pieces if p not in alone] if alone else pieces
        groups = [pieces[i : i + 500] for i in range(0, len(pieces), 500)]
        encoded = self._tokenizer.encode_batch_fast([_SEPARATOR.join(g) for g in groups], add_special_tokens=False)
        for group, one in zip(groups, encoded, strict=True):
            ids = np.array(one.ids, "<u4")
            cuts = (np.flatnonzero(ids == self._separator) * 4).tolist()
            raw = ids.tobytes()
            for piece, start, end in zip(group, [-4, *cuts], [*cuts, len(raw)], strict=True):
                out[piece] = raw[start + 4 : end]
        return out

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; none for NULL and empty texts."""
        out: list[np.ndarray] = []
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        start = 0
        while start < len(texts):
            limit = (ends[start - 1] if start else 0) + SLICE_BYTES
            end = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            out.extend(self._encode(texts.slice(start, end - start)))
            start = end
        return out

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        pieces, counts, first_alone = self._split(texts)
        coded = pieces.dictionary_encode()
        keys, place = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if first_alone:
            # Only the first piece of a text stands without a space before it.
            first = (np.cumsum(counts) - counts)[counts > 0]
            starts = [keys[i] for i in place[first].tolist()]
            keys = [" " + key for key in keys] + starts
            place = place.copy()
            place[first] = np.arange(len(keys) - len(starts), len(keys))
        found = pa.array(self._look_up(keys), pa.large_binary()).take(pa.array(place))
        _, offsets, ids = found.buffers()
        bounds = np.frombuffer(offsets, np.int64)[np.concatenate([[0], np.cumsum(counts)])] // 4
        return np.split(np.frombuffer(ids or b"", "<u4", int(bounds[-1])), bounds[1:-1])


_ENCODERS: dict[tuple, PieceEncoder] = {}


def encoder(path: str, split: Callable) -> PieceEncoder:
    """The encoder of this worker process for a tokenizer file."""
    key = (path, split.__name__)
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[key] = PieceEncoder(path, split)
    return _ENCODERS[key]
