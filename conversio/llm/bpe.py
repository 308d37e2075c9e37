"""Byte-pair encoding and decoding of whole texts with a byte-level vocabulary.

A word's merges are found with a segment tree over the ranks of its adjacent pairs: the root holds
the leftmost pair of lowest rank, merging it changes three leaves, and each change climbs to the root
in logarithmic time; in the small trees of short words, all inner nodes are renewed at once instead.
Words of about the same length are merged together, one row of arrays each. Texts are first cut into
words where that is seen from their bytes, and each distinct word of many texts is looked up once. Ids
of words met before are kept in a bounded per-process table, so only new words are merged.

NULL and empty texts have no ids. Rows are independent: repeated rows and ids give repeated results.
Strings of the vocabulary's special tokens inside a text become those tokens, as in the tokenizers
library with its default settings.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The split pattern of byte-level vocabularies of this kind.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose ids a process keeps at most.
KNOWN_WORDS = 800_000
BATCH_CHARS = 1 << 20
#: Characters that are encoded together; the more there are, the fewer words are looked up again.
ENCODED_CHARS = 1 << 22
#: Leaves of the trees that are merged together, and leaves of trees so small that renewing all inner nodes is faster than climbing.
BLOCK_LEAVES, RENEWED_LEAVES = 1 << 16, 16

_NONE = np.int64(1) << np.int64(62)
_POSITION_BITS = np.int64(32)
#: What a byte tells about the character that it begins or ends.
_LETTER, _SPACE, _OTHER, _LATIN = 1, 2, 4, 8
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[33:127] = _OTHER
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[[*range(9, 14), 32]] = _SPACE
_KIND[0xC3] = _LATIN


def cut_text(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where the split pattern begins a new word, whatever else the text holds.

    These are the ends of letters before other ASCII characters, white space after visible characters, and what
    follows a single line feed. Only ASCII and the letters of Latin-1 are looked at; the pattern finds the other places.
    """
    kind = _KIND[data]
    # A letter of Latin-1 is 0xC3 and one more byte; two of those bytes make the signs for times and division.
    latin = np.flatnonzero(kind[:-1] == _LATIN) + 1
    kind[latin[(data[latin] != 0x97) & (data[latin] != 0xB7)]] = _LETTER
    before, here = kind[:-1], kind[1:]
    ends = (before == _LETTER) & (data[1:] < 128) & (here != _LETTER) | (before & (_LETTER | _OTHER) != 0) & (here == _SPACE)
    # A line feed that begins a word itself and has no white space behind it is a word of its own.
    ends[1:] |= ends[:-1] & (data[1:-1] == 10) & (here[1:] & (_LETTER | _OTHER | _LATIN) != 0)
    return np.flatnonzero(ends) + 1


def _values(array: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Bounds and bytes of the values of a new large binary array."""
    _, bounds, data = array.buffers()
    return np.frombuffer(bounds, dtype=np.int64)[: len(array) + 1], data if data is not None else pa.py_buffer(b"")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file's JSON text."""

    def __init__(self, tokenizer_json: str):
        stored = json.loads(tokenizer_json)
        vocab: dict[str, int] = stored["model"]["vocab"]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in stored["model"]["merges"]]
        symbols = byte_symbols()
        special = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
        self.size = max([*vocab.values(), *special.values()]) + 1
        self.of_byte = np.zeros(256, dtype=np.int64)
        for symbol, byte in symbols.items():
            self.of_byte[byte] = vocab[symbol]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        self._by_key = np.argsort(keys, kind="stable")
        self._keys = keys[self._by_key]
        self._merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        both = np.arange(1 << 16)
        self._of_bytes = self._ranked(self.of_byte[both >> 8], self.of_byte[both & 255], np.int64(0))
        tokens = [b""] * self.size
        for token, i in vocab.items():
            tokens[i] = bytes(symbols[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        self._bytes = pa.array(tokens, pa.large_binary())
        self._special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._split = regex.compile(SPLIT)
        self._known: dict[str, bytes] = {}

    def _ranked(self, left: np.ndarray, right: np.ndarray, position: np.ndarray | np.int64) -> np.ndarray:
        """Leaves of the tree: rank and position of each pair, or no pair."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        leaf = (self._by_key[at] << _POSITION_BITS) | position
        return np.where((self._keys[at] == key) & (left >= 0) & (right >= 0), leaf, _NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        out = [b""] * len(words)
        length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        bits = np.ceil(np.log2(np.maximum(length - 1, 1))).astype(np.int64)
        for own in np.unique(bits).tolist():
            members, rows = np.flatnonzero(bits == own), max(1, BLOCK_LEAVES >> own)
            for low in range(0, len(members), rows):
                part = members[low : low + rows]
                which = part.tolist()
                ids, count = self._merge_rows(b"".join([words[k] for k in which]), length[part], 1 << own)
                ends = (4 * np.cumsum(count)).tolist()
                for k, begin, end in zip(which, [0, *ends], ends):
                    out[k] = ids[begin:end]
        return out

    def _merge_rows(self, data: bytes, length: np.ndarray, width: int) -> tuple[bytes, np.ndarray]:
        """Merge words of at most width + 1 bytes; ``width`` is a power of two. Returns all ids and their number by word."""
        n, none, stride = len(length), width + 1, width + 2
        place = np.arange(stride)
        used, codes = place < length[:, None], np.zeros((n, stride), dtype=np.uint16)
        codes[used] = np.frombuffer(data, dtype=np.uint8)
        ids = np.where(used, self.of_byte[codes], -1)
        after = np.tile(np.minimum(place + 1, none), n)
        before = np.tile(np.where(place == 0, none, place - 1), n)
        tree = np.empty((n, 2 * width), dtype=np.int64)
        tree[:, width:] = np.where(used[:, 1:-1], self._of_bytes[codes[:, :-2] << 8 | codes[:, 1:-1]] | place[:-2], _NONE)

        def renew() -> None:
            level = width
            while level > 1:
                np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
                level //= 2

        renew()
        token, node = ids.ravel(), tree.ravel()
        row = np.flatnonzero(tree[:, 1] < _NONE)
        while len(row):
            cell, top = row * stride, row * (2 * width)
            root = node[top + 1]
            left = root & ((np.int64(1) << _POSITION_BITS) - 1)
            merged, right, behind = self._merged[root >> _POSITION_BITS], after[cell + left], before[cell + left]
            ahead = after[cell + right]
            token[cell + left], token[cell + right] = merged, -1
            after[cell + left], before[cell + ahead] = ahead, left
            paired, led = right < width, behind < none
            node[(top + width + right)[paired]] = _NONE
            node[top + width + left] = self._ranked(merged, token[cell + ahead], left)
            node[(top + width + behind)[led]] = self._ranked(token[(cell + behind)[led]], merged[led], behind[led])
            if width <= RENEWED_LEAVES:
                renew()
            else:
                top = np.concatenate([top, top[paired], top[led]])
                own = width + np.concatenate([left, right[paired], behind[led]])
                for _ in range(width.bit_length() - 1):
                    own = own >> 1
                    node[top + own] = np.minimum(node[top + 2 * own], node[top + 2 * own + 1])
            row = row[tree[row, 1] < _NONE]
        left_over = ids >= 0
        return ids[left_over].astype("<u4").tobytes(), left_over.sum(axis=1)

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of chunks of text that are not known yet; most are one word."""
        known = self._known
        words = [self._split.findall(c) for c in chunks]
        new = list({w for own in words for w in own if w not in known})
        known.update(zip(new, self.merge([w.encode() for w in new]), strict=True))
        known.update((c, b"".join(map(known.__getitem__, own))) for c, own in zip(chunks, words, strict=True) if len(own) > 1)

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        encoded = [t.encode() for t in texts]
        ends = np.cumsum([len(t) for t in encoded])
        data = b"".join(encoded)
        if not data:
            return [b""] * len(texts)
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[0] = begins[ends] = begins[cut_text(np.frombuffer(data, dtype=np.uint8))] = True
        bounds = np.flatnonzero(begins)
        chunks = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        distinct, known = chunks.dictionary.to_numpy(zero_copy_only=False).tolist(), self._known
        new = [c for c in distinct if c not in known]
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = distinct
        self._learn(new)
        ids = pa.array(list(map(known.__getitem__, distinct)), pa.large_binary()).take(chunks.indices)
        at, ids = _values(ids)
        ends = at[np.searchsorted(bounds, ends)].tolist()
        return [ids[begin:end].to_pybytes() for begin, end in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self._cut is None or not any(s in t for t in texts for s in self._special):
            return self._encode_plain(texts)
        parts = [self._cut.split(t) for t in texts]
        plain = iter(self._encode_plain([p for text in parts for p in text[::2]]))
        return [b"".join(self._special[p] if k % 2 else next(plain) for k, p in enumerate(text)) for text in parts]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids."""
        tokens = pa.Array.from_buffers(pa.uint32(), len(ids) // 4, [None, pa.py_buffer(ids)])
        bounds, data = _values(self._bytes.take(tokens))
        return data[: int(bounds[-1])].to_pybytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> BytePairCodec:
    """The codec of a vocabulary, built once in a process."""
    return BytePairCodec(tokenizer_json)


def text_batches(column: pa.Array, limit: int = BATCH_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts of about ``limit`` characters with their first row; NULL counts as empty."""
    first, held, size = 0, [], 0
    for value in column:
        text = value.as_py() or ""
        if held and size + len(text) > limit:
            yield first, held
            first, held, size = first + len(held), [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def encode_documents(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``ids`` (binary: little-endian unsigned 32-bit) to every row that has a ``text``."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = documents.drop("ids")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for first, texts in text_batches(batch.column("text"), ENCODED_CHARS):
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own.encode(texts), pa.binary())], [*batch.schema.names, "ids"])

    return rows.mapInArrow(encode, T.StructType([*rows.schema.fields, T.StructField("ids", T.BinaryType())]))


def round_trip_digests(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and decode every text in one pass: number of ids, SHA-256 of the ids and of the decoded text."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for first, texts in text_batches(batch.column("text"), ENCODED_CHARS):
                ids = own.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                        pa.array([hashlib.sha256(own.decode(x).encode()).hexdigest() for x in ids]),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return documents.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
