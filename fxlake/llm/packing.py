"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from fxlake.llm.batches import in_small_parts, text_rows
from fxlake.llm.text_classifier import id_and_text

SEQUENCE_TOKENS = 4096
# Tokens that a task packs at a time; its memory does not grow beyond a few times this.
BLOCK_TOKENS = 2_000_000
# Words whose ids a worker process remembers before it lets go of those not met since.
REMEMBERED_WORDS = 300_000
# ASCII marks that only added tokens join with the letter before them.
MARKS = punctuation.replace("'", "")


class WordTokenizer:
    """Token ids of texts, looked up word by word.

    Vocabularies that drop white space give a word the same ids wherever it stands, so
    each distinct word is encoded once, many at a time with a mark between them.  For other
    vocabularies texts are encoded whole.
    """

    MARK = "~"

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # A letter and the mark after it, where an added token holds them side by side.
        self._joined = {a + b for t in added for a, b in pairwise(t.lower()) if a in ascii_letters and b in MARKS}
        mark, *parts = self._ids([self.MARK, "a", "b", ",", "c"])
        self._mark = mark[0]
        whole = self._ids([f"a b,\n {self.MARK} c"])[0]
        in_words = len(mark) == 1 and whole == [*parts[0], *parts[1], *parts[2], *mark, *parts[3]]
        self._by_word = in_words and not any(c.isspace() for t in added for c in t)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Adds new words.  Marks after a last letter are encoded apart, as a word comes
        with many of them, unless an added token such as ``<|endoftext|>`` may span both."""
        cut = {}
        for word in words:
            stem = word.rstrip(MARKS)
            if 0 < len(stem) < len(word) and stem[-1] in ascii_letters and word[len(stem) - 1 :][:2].lower() not in self._joined:
                cut[word] = (stem, word[len(stem) :])
        parts = set(words).difference(cut).union(*cut.values()).difference(self._known)
        again = parts & self._earlier.keys()
        self._known.update((w, self._earlier[w]) for w in again)
        self._encode_words(list(parts - again))
        self._known.update((word, self._known[stem] + self._known[marks]) for word, (stem, marks) in cut.items())

    def _encode_words(self, words: list[str]) -> None:
        marked = [w for w in words if self.MARK in w]
        self._known.update((w, np.array(ids, np.uint32).tobytes()) for w, ids in zip(marked, self._ids(marked)))
        plain = [w for w in words if self.MARK not in w]
        groups = [plain[i : i + 50] for i in range(0, len(plain), 50)]
        for group, ids in zip(groups, self._ids([f" {self.MARK} ".join(g) for g in groups])):
            found = np.array([*ids, self._mark], np.uint32)
            ends = (4 * np.flatnonzero(found == self._mark)).tolist()
            data = found.tobytes()
            self._known.update(zip(group, (data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self._by_word:
            return [np.array(ids, np.uint32) for ids in self._ids(texts)]
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._known) > REMEMBERED_WORDS:
            self._earlier, self._known = self._known, {}
        new = set().union(*split).difference(self._known)
        self._learn(list(new))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.uint32) for words in split]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process, with the words that earlier tasks have met."""
    return WordTokenizer(definition)


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree whose leaves are the
    capacities: the tightest window that still fits is found in logarithmic steps."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, free: int, change: int) -> None:
        node = free + self._leaves
        while node:
            self._count[node] += change
            node >>= 1

    def put(self, window: int, free: int) -> None:
        self._windows[free].append(window)
        self._add(free, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Removes and returns a window with the least free room of ``needed`` or more,
        with that room; None if no window has it."""
        node = needed + self._leaves
        while not self._count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        free = node - self._leaves
        self._add(free, -1)
        return self._windows[free].pop(), free


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece (1 to ``capacity`` tokens) its window and its offset there, taking
    pieces from long to short and putting each in the tightest window that fits."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, count = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = open_windows.take(size)
        if found is None:
            found, count = (count, capacity), count + 1
        window[i], offset[i] = found[0], capacity - found[1]
        if found[1] > size:
            open_windows.put(found[0], found[1] - size)
    return window, offset


def cut_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts documents into full windows and a rest: document number, start and length of
    each piece."""
    parts = -(-lengths // capacity)
    document = np.repeat(np.arange(len(lengths)), parts)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(parts) - parts, parts)) * capacity
    return document, start, np.minimum(lengths[document] - start, capacity)


def fill_loose_windows(pieces: np.ndarray, window: np.ndarray, offset: np.ndarray, capacity: int) -> tuple:
    """Fills windows with much room from the emptiest ones, whose pieces are cut to fit.

    ``pieces`` has the columns document, start, length.  Windows that lack less than a
    64th of their capacity, or hold a power of two, stay.  Of the others no more are
    emptied than it takes to fill the rest, and all pieces of the rest stay whole.  What is
    left over goes to windows of 2048, 1024, ... tokens, which need no padding in batches
    of sequences of equal length.
    """
    used = np.bincount(window, pieces[:, 2]).astype(np.int64)
    loose = np.flatnonzero((used < capacity - capacity // 64) & (used & (used - 1) != 0))
    if not len(loose):
        return pieces, window, offset
    loose = loose[np.argsort(used[loose], kind="stable")]
    room = capacity - used[loose]
    spare = np.cumsum(used[loose]) - (room.sum() - np.cumsum(room))
    emptied = int(np.argmax(spare >= 0)) + 1
    left_over = int(spare[emptied - 1])
    new = [1 << b for b in reversed(range(capacity.bit_length())) if left_over >> b & 1]
    slot_window = np.concatenate([loose[emptied:], len(used) + np.arange(len(new))])
    slot_offset = np.concatenate([used[loose[emptied:]], np.zeros(len(new), np.int64)])
    slot_ends = np.cumsum(np.concatenate([room[emptied:], np.array(new, np.int64)]))
    moves = np.isin(window, loose[:emptied])
    order = np.lexsort((offset[moves], window[moves]))
    moved = pieces[moves][order]
    ends = np.cumsum(moved[:, 2])
    stops = np.union1d(ends, slot_ends)
    starts = np.concatenate([[0], stops[:-1]])
    source, slot = np.searchsorted(ends, starts, "right"), np.searchsorted(slot_ends, starts, "right")
    inside = starts - (ends - moved[:, 2])[source]
    again = np.column_stack([moved[source, 0], moved[source, 1] + inside, stops - starts])
    return (
        np.concatenate([pieces[~moves], again]),
        np.concatenate([window[~moves], slot_window[slot]]),
        np.concatenate([offset[~moves], slot_offset[slot] + starts - np.concatenate([[0], slot_ends])[slot]]),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents laid out in sequences of at most ``capacity`` tokens.

    A document is the ids of its text followed by ``end_id``; a null or empty text is
    that id alone.  One longer than a sequence is first cut into full windows and a
    rest.  Where windows stay loose, the emptiest of them are cut up to fill the others.

    Returns one row per piece: ``<id_col>, start`` (tokens of the document before it),
    ``ids, ids_crc32`` (of the ids as little-endian 32-bit numbers, for readers to verify
    a piece), ``doc_tokens, sequence_id, offset``.  Pieces of a sequence lie side by side
    from offset 0.

    Each task packs its own documents, in blocks of ``BLOCK_TOKENS``, so nothing is
    shuffled and a sequence is always whole within one task's output.  Sequence ids are
    unique and not consecutive.  Repeated rows and null ids are packed like any others;
    an empty table gives no rows.  Other columns are ignored.
    """
    texts = text_rows(id_and_text(docs, id_col, text_col))
    kind = dict(texts.dtypes)["id"]
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    id_type = to_arrow_type(texts.schema["id"].dataType)

    def packed(ids: list, tokens: list[np.ndarray], first_sequence: int) -> tuple[list[pa.RecordBatch], int]:
        lengths = np.array([len(t) for t in tokens], np.int64)
        document, start, size = cut_pieces(lengths, capacity)
        window, offset = best_fit_decreasing(size, capacity)
        pieces, window, offset = fill_loose_windows(np.column_stack([document, start, size]), window, offset, capacity)
        document, start, size = pieces.T
        batches = []
        for low in range(0, len(document), 500):
            part = slice(low, low + 500)
            parts = [tokens[d][s : s + n] for d, s, n in zip(document[part], start[part], size[part])]
            bounds = np.concatenate([[0], np.cumsum(size[part])]).astype(np.int32)
            batches.append(
                pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[d] for d in document[part]], id_type),
                        pa.array(start[part]),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(parts).astype(np.int32))),
                        pa.array([zlib.crc32(p.astype("<u4", copy=False)) for p in parts], pa.int64()),
                        pa.array(lengths[document[part]]),
                        pa.array(window[part] + first_sequence),
                        pa.array(offset[part]),
                    ],
                    ["id", "start", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
                )
            )
        return batches, first_sequence + int(window.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        sequence = TaskContext.get().partitionId() << 32
        ids, tokens, held = [], [], 0
        for batch in in_small_parts(batches):
            encoded = tokenizer.encode([t or "" for t in batch.column("text").to_pylist()])
            for id_, found in zip(batch.column("id").to_pylist(), encoded):
                ids.append(id_)
                tokens.append(np.append(found, np.uint32(end_id)))
                held += len(found) + 1
            if held >= BLOCK_TOKENS:
                done, sequence = packed(ids, tokens, sequence)
                yield from done
                ids, tokens, held = [], [], 0
        if ids:
            yield from packed(ids, tokens, sequence)[0]

    schema = f"id {kind}, start bigint, ids array<int>, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)
