"""Token ids of whole texts, encoding each distinct piece of text once.

No token spans a single space between two words, so texts are cut there. A
tokenizer that lower-cases texts and leaves out white space also allows cuts
between words and marks. What is cut off repeats much more often than whole
texts do; a worker remembers the ids of pieces it has met, up to a fixed number.
Beyond it, only the pieces of the present texts stay, which holds the common ones.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Pieces that a worker remembers, about 150 bytes each; about half of it where they are single words, which recur more.
REMEMBERED = 600_000
#: Pieces that are encoded as one text where the tokenizer allows it.
JOINED = 100
#: A space and a word without white space: nothing beside such a piece changes its ids.
_SPACE_AND_WORD = r"^ [^\pZ\pC]+$"
#: The same of characters that Unicode normalization keeps and whose small letters have as many bytes; no added token
#: is made of them alone.
_LATIN_WORD = r"^ ?[!-{}~¡-¬®-įı-ňŊ-ſ]+$"
_LOWERCASED = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]

_encoders: dict[int, TextEncoder] = {}


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer; ``folder`` is by default that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoder_of(definition: str) -> TextEncoder:
    """This process's encoder for a definition, with what it remembers."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


class TextEncoder:
    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = self.word_tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.token_bytes, self.words = _token_bytes(parts), _SPACE_AND_WORD
        self.lowercased = _lowercases_words(parts)
        if self.lowercased:  # words are lower-cased all at once, which is much faster
            self.word_tokenizer = Tokenizer.from_str(json.dumps(parts | {"normalizer": None}))
            self.token_bytes, self.words = _sizes(parts), _LATIN_WORD
        #: Places of pieces in the order of their keys, and those that the last texts had.
        self.known: dict[str, int] = {}
        self.recent = np.zeros(0, np.int64)
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def forget_older(self) -> None:
        """Remember only the pieces of the last texts."""
        self._keep(np.array(list(self.known), object)[self.recent], self.recent)
        self.recent = np.arange(len(self.recent))

    def _keep(self, texts: np.ndarray, place: np.ndarray) -> None:
        """Forget all pieces but these, which get the places 0, 1, ..."""
        ends, self.ids = self._joined_ids(self.starts[place], np.diff(self.starts)[place])
        self.starts, self.known = ends, dict(zip(texts, range(len(texts)), strict=True))

    def _joined_ids(self, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each of these pieces start, with their end, and all their ids."""
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        # From one id to the next: a step of one, or a jump to the next piece's first id.
        return ends, self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each text's ids start, and the ids. Null and empty texts have none."""
        first, pieces = (cut_at_words if self.lowercased else cut_at_spaces)(texts)
        coded = pieces.dictionary_encode()
        place = self._places(coded.dictionary)
        size = np.diff(self.starts)[place].astype(np.int32)[coded.indices.to_numpy()]
        ends, ids = self._joined_ids(self.starts[place][coded.indices.to_numpy()], size)
        return ends[first], ids

    def _places(self, pieces: pa.Array) -> np.ndarray:
        texts = pieces.to_numpy(zero_copy_only=False)
        place = np.fromiter(map(self.known.get, texts, repeat(-1)), np.int64, len(texts))
        if len(self.known) + np.count_nonzero(place < 0) > REMEMBERED // (2 if self.lowercased else 1):
            met = np.flatnonzero(place >= 0)
            self._keep(texts[met], place[met])
            place[met] = np.arange(len(met))
        new = np.flatnonzero(place < 0)
        if len(new):
            words = np.zeros(len(new), bool)
            if self.token_bytes is not None:
                words = pc.match_substring_regex(pieces.take(new), self.words).to_numpy(zero_copy_only=False)
            for group, encode in ((new[words], self._encode_joined), (new[~words], self._encode_each)):
                if not len(group):
                    continue
                sizes, ids = encode(pieces.take(group))
                place[group] = np.arange(len(self.known), len(self.known) + len(group))
                self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
                self.ids = np.concatenate([self.ids, ids])
                self.known.update(zip(texts[group], place[group].tolist(), strict=True))
        self.recent = place
        return place

    def _encode_each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and all ids."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces.to_pylist(), add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return sizes, np.fromiter((i for one in ids for i in one), np.uint32, int(sizes.sum()))

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that are one word; the bytes of tokens tell where each piece ends."""
        if self.lowercased:
            pieces = pc.utf8_lower(pieces)
        texts, between = pieces.to_numpy(zero_copy_only=False), " " if self.lowercased else ""
        coded = [np.zeros(0, np.uint32)]
        for i in range(0, len(texts), JOINED):  # what the tokenizer returns takes much more memory than ids
            joined = between.join(texts[i:i + JOINED])
            coded.append(np.array(self.word_tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32))
        ids = np.concatenate(coded)
        size = pc.binary_length(pieces).to_numpy().astype(np.int64)
        if self.lowercased:  # spaces are in no token
            size -= pc.starts_with(pieces, " ").to_numpy(zero_copy_only=False)
        last = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(size))
        return np.diff(last, prepend=-1), ids


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Bytes of text that each token stands for, or None if tokens don't keep all bytes of a text."""
    splitter = definition.get("pre_tokenizer") or {}
    if (definition.get("normalizer") or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space")
            or not splitter.get("use_regex", True)):
        return None
    return _sizes(definition)


def _lowercases_words(definition: dict) -> bool:
    """Whether texts are lower-cased and cut at white space, and all else of them is in tokens."""
    cut, coded = ((definition.get("pre_tokenizer") or {}).get("pretokenizers") or [{}, {}])[:2]
    return ((definition.get("normalizer") or {}).get("normalizers") == _LOWERCASED
            and cut.get("type") == "Split" and cut["behavior"] == "Removed" and cut["invert"]
            and cut["pattern"].get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
            and coded.get("type") == "ByteLevel" and not coded["add_prefix_space"] and not coded["use_regex"]
            and all(re.fullmatch(r"<\|[a-z]+\|>", t["content"]) for t in definition.get("added_tokens", [])))


def _sizes(definition: dict) -> np.ndarray:
    """Bytes of text that each token stands for."""
    end = definition["model"].get("end_of_word_suffix") or ""
    sizes = {i: len(token.removesuffix(end)) for token, i in definition["model"]["vocab"].items()}
    sizes |= {t["id"]: len(t["content"].encode()) for t in definition.get("added_tokens", [])}
    found = np.zeros(max(sizes) + 1, np.int64)
    found[list(sizes)] = list(sizes.values())
    return found


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts among the bytes of all texts, with their end, and these bytes."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return bounds - bounds[0], np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]


def _pieces(starts: np.ndarray, letters: bytes) -> pa.Array:
    edges = np.append(starts, len(letters)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(letters))


def cut_at_spaces(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(first piece of each text and number of pieces, pieces), cut before each single space between other characters.

    A space next to any other white space stays inside its piece.
    """
    bounds, letters = _letters(texts)
    padded = np.concatenate([[32, 32, 32], letters, [32]]).astype(np.uint8)
    here, before, after = padded[3:-1], padded[2:-2], padded[4:]
    second, third = padded[1:-3], padded[:-4]
    blank = (padded == 32) | ((padded >= 9) & (padded <= 13)) | ((padded >= 28) & (padded <= 31))
    # White space beyond ASCII begins with bytes C2, E1, E2 or E3.
    wide_before = ((second == 0xC2) & ((before == 0x85) | (before == 0xA0))) | ((third >= 0xE1) & (third <= 0xE3))
    wide_after = (after == 0xC2) | ((after >= 0xE1) & (after <= 0xE3))
    cut = (here == 32) & ~blank[2:-2] & ~blank[4:] & ~wide_before & ~wide_after
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(cut)
    return np.searchsorted(starts, bounds), _pieces(starts, letters.tobytes())


_BLANKS = b"\t\n\v\f\r "
_LETTER, _DIGIT, _MARK, _QUOTE, _BLANK, _LEAD, _TRAIL, _OTHER = (1 << i for i in range(8))


def _kind(byte: int) -> int:
    """What a byte of UTF-8 is. Lead and trail are those of accented Latin letters, but for a few trails that signs have too."""
    if byte >= 128:
        return (_LEAD if 0xC3 <= byte <= 0xC5 else
                _TRAIL if byte < 0xC0 and byte not in (0x97, 0xB0, 0xB7) else _OTHER)
    if byte in _BLANKS:
        return _BLANK
    if byte <= 32 or byte == 127 or chr(byte) == "|":  # the bar is part of added tokens
        return _OTHER
    return _LETTER if chr(byte).isalpha() else _DIGIT if chr(byte).isdigit() else _QUOTE if chr(byte) == "'" else _MARK


_KINDS = bytes(map(_kind, range(256)))
_SMALL = bytes(32 if b in _BLANKS else b for b in bytes(range(256)).lower())
#: By the kind of a byte: the kinds before which a text may be cut after it. A quote may start an ending, such as 's.
_CUT_BEFORE = bytes({_LETTER: _DIGIT | _MARK | _QUOTE, _DIGIT: _LETTER | _DIGIT | _MARK | _QUOTE,
                     _MARK: _LETTER | _DIGIT}.get(kind, 0) for kind in range(256))


def cut_at_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The same, cut before white space and between words, digits and marks.

    White space becomes single spaces, and letters A-Z small ones unless a character beside them may change that.
    """
    bounds, letters = _letters(texts)
    raw = letters.tobytes()
    kind = np.frombuffer(bytearray(raw.translate(_KINDS)), np.uint8)
    accented = ((kind[:-1] == _LEAD) & (kind[1:] == _TRAIL)).view(np.uint8)
    kind[:-1] ^= accented * np.uint8(_LEAD ^ _LETTER)
    kind[1:] ^= accented * np.uint8(_TRAIL ^ _LETTER)
    blank = kind == _BLANK
    cut = blank.copy()
    cut[1:] |= (np.frombuffer(kind.tobytes().translate(_CUT_BEFORE), np.uint8)[:-1] & kind[1:]) > 0
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    letters = np.frombuffer(bytearray(raw.translate(_SMALL)), np.uint8)
    kept = (kind[:-1] == _LETTER) & (kind[1:] >= _LEAD)  # an accent of its own may follow
    if b"<|" in raw:  # added tokens are in small letters only
        kept[:] = True
    kept = np.flatnonzero(kept & (letters[:-1] >= 97))
    letters[kept] = np.frombuffer(raw, np.uint8)[kept]
    doubled = np.flatnonzero(blank[:-1] & blank[1:])
    if len(doubled):
        letters, cut = np.delete(letters, doubled), np.delete(cut, doubled)
        bounds -= np.searchsorted(doubled, bounds)
    starts = np.flatnonzero(cut)
    return np.searchsorted(starts, bounds), _pieces(starts, letters.tobytes())


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """crc32 of ids as little-endian 32-bit numbers."""
    return pa.array([zlib.crc32(np.frombuffer(x.as_buffer(), "<u2").astype("<u4").tobytes()) for x in ids], pa.int64())
