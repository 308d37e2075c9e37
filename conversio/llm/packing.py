"""Packing of documents into training sequences of a fixed length, in order.

Documents become tokens, each ended by a separator, and stand one after another as one stream per
input partition. A dynamic program chooses where to cut the stream into windows: after a document,
after a sentence, or, where a sentence runs on for long, inside it. It minimises padding plus a
penalty for every cut that truncates a document. The cheapest earlier cut for each position comes
from a monotone queue, so the time is linear in the number of possible cuts.

The stream is planned block by block: the last windows of a block are planned again with the next
one, so memory holds one block (or one document, if that is longer) and nothing is shuffled.

A NULL or empty text is a lone separator. Repeated rows and ids are packed as rows of their own.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from conversio.llm.bpe import byte_symbols, text_batches

SEQUENCE_TOKENS = 2048
SEPARATOR = 1
#: Tokens of padding that a cut after a sentence, or inside one, is worth avoiding.
SENTENCE_PENALTY = 8
INNER_PENALTY = 32
#: Sentences longer than this may be cut inside, at every so many tokens.
INNER_STEP = 32
BLOCK_TOKENS = 1 << 18

#: Closes a word on its way to the encoder.
WORD_END = "\x01"
#: Lower-case letters and caseless ones: Latin, kana and Chinese.
_LETTERS = "a-zªµºß-öø-\u017f\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fef"
#: Characters that Unicode versions or normal forms may treat in more than one way, or that are no text.
_UNUSUAL = re.compile(r"[^\t\n\r -~¡-\u017f\u2010-\u2027\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fef]")
_NUMBERS = "0-9²³¹¼½¾"
_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\s{_LETTERS}{_NUMBERS}]+")


class WordTokens:
    """Ids of whole texts by a vocabulary that lower-cases, drops white space and marks the ends of words.

    Texts of ordinary characters are cut into words here, each closed by a marker byte that stands for
    the vocabulary's end-of-word suffix, and encoded as bytes. The tokenizers library takes all others.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        model = json.loads(tokenizer_json)["model"]
        suffix, symbols = model["end_of_word_suffix"], byte_symbols()
        special = {t.content for t in self._tokenizer.get_added_tokens_decoder().values()}
        ranks = {}
        for token, i in model["vocab"].items():
            if token not in special:
                ranks[bytes(symbols[c] for c in token.removesuffix(suffix)) + WORD_END.encode() * token.endswith(suffix)] = i
        self._words = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={})
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        vocab = self._tokenizer.get_vocab(with_added_tokens=True)
        self.ends_sentence = np.zeros(max([SEPARATOR, *vocab.values()]) + 1, dtype=bool)
        self.ends_sentence[[i for token, i in vocab.items() if re.fullmatch(r"[.!?]+(</w>)?", token)]] = True

    def encode(self, text: str) -> np.ndarray:
        if _UNUSUAL.search(text) or self._special.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return self._words.encode_to_numpy(WORD_END.join([*_WORD.findall(text.lower()), ""]), disallowed_special=())


@functools.lru_cache(maxsize=2)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """The encoder of a vocabulary, built once in a process."""
    return WordTokens(tokenizer_json)


def choose_cuts(at: list[int], penalty: list[int], window: int) -> list[int]:
    """The cheapest cuts of a stream into windows of at most ``window`` tokens.

    ``at`` holds the possible cuts in order, from the start to the end of the stream, with gaps of
    at most ``window``; ``penalty`` is the cost of cutting there. Returns indices into ``at``.
    """
    cost, back = [0] * len(at), [0] * len(at)
    queue = deque([0])
    for j in range(1, len(at)):
        reach = at[j] - window
        while at[queue[0]] < reach:
            queue.popleft()
        back[j] = best = queue[0]
        # Padding is window - (at[j] - at[i]); summed over windows, the positions cancel.
        cost[j] = own = cost[best] + window + penalty[j]
        while queue and cost[queue[-1]] >= own:
            queue.pop()
        queue.append(j)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def tail_lengths(length: int, window: int) -> list[int]:
    """Lengths for the last tokens of a stream: one padded window, or powers of two, which need no padding."""
    powers = [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]
    return [length] if window - length <= INNER_PENALTY * (len(powers) - 1) else powers


class _Stream:
    """Documents that wait to be cut into windows."""

    def __init__(self, ends_sentence: np.ndarray, window: int):
        self.ends_sentence, self.window = ends_sentence, window
        self.doc: list = []
        self.ids: list[np.ndarray] = []
        self.start: list[int] = []
        self.total: list[int] = []
        self.held = self.sequence = 0

    def add(self, doc: object, ids: np.ndarray) -> None:
        self.doc.append(doc)
        self.ids.append(ids)
        self.start.append(0)
        self.total.append(len(ids))
        self.held += len(ids)

    def _possible(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sentence = np.flatnonzero(self.ends_sentence[ids]) + 1
        firm = np.union1d(np.concatenate([[0], ends]), sentence)
        gap = np.diff(firm)
        long = np.flatnonzero(gap > 2 * INNER_STEP)
        count = gap[long] // INNER_STEP - 1
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + 1
        inner = np.repeat(firm[long], count) + nth * INNER_STEP
        at = np.union1d(firm, inner)
        penalty = np.full(len(at), SENTENCE_PENALTY)
        penalty[np.searchsorted(at, inner)] = INNER_PENALTY
        penalty[np.searchsorted(at, ends)] = 0
        return at, penalty

    def cut(self, last: bool) -> list[tuple]:
        """Pieces of the windows that are settled; all of them if no more documents follow."""
        if not self.held:
            return []
        ids = np.concatenate(self.ids)
        ends = np.cumsum([len(x) for x in self.ids])
        at, penalty = self._possible(ids, ends)
        cuts = at[choose_cuts(at.tolist(), penalty.tolist(), self.window)]
        if last:
            tail = cuts[-2] + np.cumsum(tail_lengths(int(cuts[-1] - cuts[-2]), self.window))
            cuts = np.concatenate([cuts[:-1], tail])
        else:
            cuts = cuts[: max(1, len(cuts) - 2)]
        edges = np.union1d(cuts, ends[ends < cuts[-1]])
        begins = ends - [len(x) for x in self.ids]
        doc = np.searchsorted(ends, edges[:-1], side="right")
        window = np.searchsorted(cuts, edges[:-1], side="right") - 1
        raw = memoryview(np.ascontiguousarray(ids, dtype="<u4")).cast("B")
        pieces = [
            (self.doc[d], self.start[d] + a - b, z - a, zlib.crc32(raw[4 * a : 4 * z]), self.total[d], self.sequence + w, a - c)
            for d, a, z, b, w, c in zip(doc.tolist(), edges[:-1].tolist(), edges[1:].tolist(), begins[doc].tolist(), window.tolist(), cuts[window].tolist(), strict=True)
        ]
        self.sequence += len(cuts) - 1
        self._keep_from(int(cuts[-1]), begins, ends)
        return pieces

    def _keep_from(self, cut: int, begins: np.ndarray, ends: np.ndarray) -> None:
        rest = int(np.searchsorted(ends, cut, side="right"))
        self.doc, self.ids, self.start, self.total = self.doc[rest:], self.ids[rest:], self.start[rest:], self.total[rest:]
        if self.ids and (gone := cut - int(begins[rest])) > 0:
            self.ids[0] = self.ids[0][gone:]
            self.start[0] += gone
        self.held = sum(len(x) for x in self.ids)


PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack_documents(documents: DataFrame, tokenizer_json: str, window: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    Sequences shorter than ``window`` are to be padded to it, unless their length is a power of two.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(shared.value)
        stream = _Stream(tokens.ends_sentence, window)
        part = TaskContext.get().partitionId() << 40
        schema = pa.schema([(name, pa.int64()) for name in PIECE_COLUMNS])

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            if pieces := stream.cut(last):
                columns = [list(c) for c in zip(*pieces, strict=True)]
                columns[5] = [part + s for s in columns[5]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

        for batch in batches:
            doc = batch.column("doc_id").to_pylist()
            for first, texts in text_batches(batch.column("text")):
                for k, text in enumerate(texts):
                    stream.add(doc[first + k], np.append(tokens.encode(text), np.uint32(SEPARATOR)))
                if stream.held >= BLOCK_TOKENS:
                    yield from rows(last=False)
        yield from rows(last=True)

    return documents.select("doc_id", "text").mapInArrow(pack, ", ".join(f"{name} long" for name in PIECE_COLUMNS))
