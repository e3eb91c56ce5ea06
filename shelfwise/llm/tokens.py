"""Tokenizing whole texts quickly inside Spark tasks.

Most words of a text have occurred before.  The split patterns of the tokenizer files
never join a character with white space after it, nor a letter with a digit or sign
after it, so a text may be cut there and every piece tokenized on its own with the same
result.  Each different piece of a batch of texts is looked up once among those of
earlier batches, only new ones reach the tokenizer, and the ids are then put wherever
the piece stands.
"""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = np.dtype("<u4")
# Bytes of text that are tokenized together: the more, the fewer pieces are new.
BATCH_BYTES = 8 << 20
JOINED_WORDS = 200
KNOWN_PIECES, KNOWN_BYTES = 500_000, 40
SPACE, NEWLINE = 32, 10
# How byte-level vocabularies write the space before a word.
SPACE_MARK = "Ġ"

_byte = np.arange(256)
_letter = ((_byte | 32) >= ord("a")) & ((_byte | 32) <= ord("z")) & (_byte < 128)
_sign = (_byte > SPACE) & (_byte < 127) & ~_letter
_gap = (_byte == SPACE) | (_byte == NEWLINE)
# Second bytes of the letters from U+00C0 to U+00FF; two signs are among them.
_second = (_byte >= 0x80) & (_byte < 0xC0) & ~np.isin(_byte, (0x97, 0xB7))
# Bytes that begin a character which is surely no white space.
_visible = (_byte > SPACE) & ~np.isin(_byte, (0xC2, 0xE1, 0xE2, 0xE3))


def _parts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets from 0, joined bytes) of an Arrow column of strings or bytes without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return offsets - offsets[0], data


def _joined(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def pieces(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start, the end of the last text included."""
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = _gap[data[:-1]] & _visible[data[1:]]
    cut[offsets[1:] - 1] = False  # what follows is another text
    cut[1:-1] |= _letter[data[:-1]] & _sign[data[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut)


def _word_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to letters of ASCII or Latin-1."""
    inside = _letter[data]
    wide = (data[:-1] == 0xC3) & _second[data[1:]]
    inside[:-1] |= wide
    inside[1:] |= wide
    return inside


class WordCachedEncoder:
    """Token ids of texts by a tokenizer file, without special tokens.

    Keeps up to KNOWN_PIECES short pieces and their ids, about 20 MB.
    """

    def __init__(self, path: str):
        self._tokenizer, self._words, self._marked, self._marks_first = _tokenizers(path)
        self._known = pa.array([], pa.large_binary()), pa.array([], pa.large_list(pa.uint32()))

    def _plain_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids of each word) of words that are a space and letters."""
        offsets, data = _parts(words)
        cuts = np.append(offsets[:-1:JOINED_WORDS], offsets[-1]).tolist()
        data = data.tobytes()
        ids, _ = _ids(self._words, [data[a:b].decode() for a, b in zip(cuts, cuts[1:])])
        at = np.flatnonzero(self._marked[ids])
        return ids, np.diff(at, append=len(ids)) if self._marks_first else np.diff(at, prepend=-1)

    def _distinct(self, found: pa.Array) -> pa.Array:
        """List column with the ids of each different piece."""
        offsets, data = _parts(found)
        letters = np.concatenate([[0], np.cumsum(_word_bytes(data))])
        sizes = np.diff(offsets)
        plain = (data[offsets[:-1]] == SPACE) & (np.diff(letters[offsets]) == sizes - 1) & (sizes > 1)
        if self._marked is None:
            plain[:] = False
        others = found.filter(pa.array(~plain)).cast(pa.large_string()).to_pylist()
        parts = [_ids(self._tokenizer, others)]
        if plain.any():
            parts.append(self._plain_words(found.filter(pa.array(plain))))
        ids, counts = (np.concatenate(x) for x in zip(*parts))
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]), pa.array(ids))
        return lists.take(pa.array(np.argsort(np.argsort(plain, kind="stable"))))

    def _looked_up(self, found: pa.Array) -> pa.Array:
        """List column with the ids of different pieces, most of them known by now."""
        known, known_ids = self._known
        at = pc.index_in(found, value_set=known)
        fresh = at.is_null()
        new = found.filter(fresh)
        ids = pa.concat_arrays([known_ids, self._distinct(new)]) if len(new) else known_ids
        at = at.fill_null(0).to_numpy(zero_copy_only=False).copy()
        at[fresh.to_numpy(zero_copy_only=False)] = np.arange(len(known), len(known) + len(new))
        result = ids.take(pa.array(at))
        if len(new):
            pieces, ids = (found, result) if len(ids) > KNOWN_PIECES else (pa.concat_arrays([known, new]), ids)
            short = pc.less_equal(pc.binary_length(pieces), KNOWN_BYTES)
            self._known = pieces.filter(short), ids.filter(short)
        return result

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, ids of each text); a null text has none."""
        offsets, data = _parts(texts.fill_null(""))
        if not len(data):
            return np.empty(0, ID_TYPE), np.zeros(len(texts), np.int64)
        starts = pieces(offsets, data)
        found = _joined(starts, data).dictionary_encode()
        lists = self._looked_up(found.dictionary).take(found.indices)
        ends = lists.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        return lists.values.to_numpy(), np.diff(ends)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit bytes."""
        ids, sizes = self.encode_column(pa.array(texts, pa.string()))
        ends = np.cumsum(sizes)
        return [ids[a:b].tobytes() for a, b in zip((ends - sizes).tolist(), ends.tolist())]


@functools.cache
def word_encoder(path: str) -> WordCachedEncoder:
    """This process's encoder, which later tasks find with its words."""
    return WordCachedEncoder(path)


def with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and sizes of texts with ``end_id`` after each text."""
    return np.insert(ids, np.cumsum(sizes), end_id), sizes + 1


def _ids(tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts, ids of each text)."""
    ids = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(itertools.chain.from_iterable(ids), np.int32, int(sizes.sum())).view(ID_TYPE), sizes


@functools.cache
def _tokenizers(path: str):
    """This process's tokenizer, loaded once, and a second one for plain words.

    That one has the same vocabulary and merges, but leaves out the search for words,
    which takes as long as the merges.  Its words are told apart by the tokens that can
    only begin or only end one.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    small, capital = (tokenizer.encode(f" {x}", add_special_tokens=False).tokens for x in "aA")
    spaced, suffix = small[0].startswith(SPACE_MARK), tokenizer.model.end_of_word_suffix
    words = Tokenizer(tokenizer.model)
    words.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.CharDelimiterSplit(" "),
        pre_tokenizers.ByteLevel(add_prefix_space=spaced, use_regex=False)])
    if small == capital:
        words.normalizer = normalizers.Lowercase()
    marked = None
    if spaced or suffix:
        marked = np.zeros(tokenizer.get_vocab_size(), bool)
        marked[[i for token, i in tokenizer.get_vocab().items()
                if (token.startswith(SPACE_MARK) if spaced else token.endswith(suffix))]] = True
    return tokenizer, words, marked, spaced


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
