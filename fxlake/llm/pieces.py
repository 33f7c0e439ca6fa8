"""Encoding texts with a SentencePiece byte-pair model, and decoding them again."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fxlake.llm.batches import in_small_parts, text_rows
from fxlake.llm.text_classifier import id_and_text

SPACE = "▁"
# Words whose ids a worker process remembers before it starts anew.
REMEMBERED_WORDS = 800_000
# Symbols of a word that merge rounds are used for.  Each round reads the whole word, so
# longer ones are merged pair by pair.
LONGEST_IN_ROUNDS = 500
# Symbols that one call merges at a time.
SYMBOLS_AT_ONCE = 200_000
NEVER = np.iinfo(np.int32).max


class MergeTable:
    """The pairs of symbols that a model merges, by rank.

    A symbol is a character or a piece.  Pieces with equal scores have equal ranks.
    """

    def __init__(self, processor: SentencePieceProcessor):
        size = processor.get_piece_size()
        plain = [i for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
        pieces = {processor.id_to_piece(i): i for i in plain}
        characters = sorted({c for piece in pieces for c in piece} - pieces.keys())
        self.symbols = pieces | {c: size + i for i, c in enumerate(characters)}
        self.unknown = size + len(characters)
        by_score = {score: rank for rank, score in enumerate(sorted({processor.get_score(i) for i in plain}, reverse=True))}
        found = []
        for piece, id_ in pieces.items():
            rank = by_score[processor.get_score(id_)]
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    found.append((left << 32 | right, rank, id_))
        self.pairs = {key: (rank, merged) for key, rank, merged in found}
        columns = np.array(sorted(found), np.int64).reshape(-1, 3)
        self._keys, self._ranks, self._merged = np.append(columns[:, 0], -1), np.append(columns[:, 1], NEVER), np.append(columns[:, 2], -1)
        self._last = len(found)
        # Characters that stand side by side in a piece.  No merge crosses any others.
        self.joined = np.unique([ord(a) << 32 | ord(b) for piece in pieces for a, b in zip(piece, piece[1:])] or [-1])
        points = np.array([ord(c) for c in self.symbols if len(c) == 1], np.int64)
        self.of_character = np.full(0x110000, self.unknown, np.int32)
        self.of_character[points] = [self.symbols[chr(p)] for p in points]

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; ``NEVER`` where the model has none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._keys[: self._last], keys)
        at = np.where(self._keys[at] == keys, at, self._last)
        return self._ranks[at], self._merged[at]


def merged_one_by_one(symbols: list[int], table: MergeTable) -> list[int]:
    """Merges the pair of the lowest rank, leftmost first, until no pair remains."""
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    waiting = []

    def offer(left: int, right: int) -> tuple | None:
        found = table.pairs.get(symbols[left] << 32 | symbols[right])
        return found and (found[0], left, right, found[1], symbols[left], symbols[right])

    waiting = [entry for left in range(len(symbols) - 1) if (entry := offer(left, left + 1))]
    heapify(waiting)
    while waiting:
        _, left, right, merged, was_left, was_right = heappop(waiting)
        if after[left] != right or symbols[left] != was_left or symbols[right] != was_right:
            continue
        symbols[left], symbols[right] = merged, -1
        after[left] = after[right]
        if after[left] < len(symbols):
            before[after[left]] = left
            if entry := offer(left, after[left]):
                heappush(waiting, entry)
        if before[left] >= 0 and (entry := offer(before[left], left)):
            heappush(waiting, entry)
    return [s for s in symbols if s >= 0]


def merged_in_rounds(symbols: np.ndarray, word: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merges the symbols of many words at once: ``symbols, word, undecided``.

    ``word`` numbers the word of each symbol, in order.  A round finds the lowest rank of
    each word's pairs, merges all pairs of that rank from left to right, and closes the
    gaps.  Words without a pair leave the rounds.

    That equals merging pair by pair unless one merge makes a new pair that goes before the
    next merge of the round.  Words where this happens are returned as ``undecided``.
    """
    done_symbols, done_words, undecided = [], [], [np.zeros(0, np.int64)]
    rank, merged = np.full(len(symbols), NEVER, np.int64), np.zeros(len(symbols), np.int64)
    changed = np.arange(len(symbols))
    while len(symbols):
        # Pairs whose symbols are as before keep their rank.
        changed = changed[changed < len(symbols) - 1]
        changed = changed[word[changed] == word[changed + 1]]
        rank[changed], merged[changed] = table.look_up(symbols[changed], symbols[changed + 1])
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
        open_ = lowest < NEVER
        if not open_.all():
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            symbols, word, rank, merged, lowest = (x[open_] for x in (symbols, word, rank, merged, lowest))
        # In a run of overlapping pairs, every second one is merged, from the left.
        at = np.flatnonzero(rank == lowest)
        places = np.arange(len(at))
        run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, places, 0))
        at = at[(places - run_start) % 2 == 0]
        new, keep = symbols.copy(), np.ones(len(symbols), bool)
        new[at] = merged[at]
        here = at[:-1][word[at[1:]] == word[at[:-1]]]
        if len(here):
            # These merges are followed by another one in their word.
            sooner = table.look_up(new[here], symbols[here + 2])[0] <= lowest[here]
            left = np.maximum(here - 1, 0)
            before = np.where(np.isin(here - 2, at), new[here - 2], symbols[left])
            has_left = (here > 0) & (word[left] == word[here])
            sooner |= has_left & (table.look_up(before, new[here])[0] <= lowest[here])
            if sooner.any():
                undecided.append(np.unique(word[here[sooner]]))
                keep = ~np.isin(word, undecided[-1])
                at = at[keep[at]]
        keep[at + 1] = False
        place = (np.cumsum(keep) - 1)[at]
        # A pair ends where the next word begins.
        rank[at] = NEVER
        symbols, word, rank, merged = new[keep], word[keep], rank[keep], merged[keep]
        changed = np.concatenate([place, place[place > 0] - 1])
    done_words = np.concatenate([*done_words, np.zeros(0, np.int64)])
    order = np.argsort(done_words, kind="stable")
    return np.concatenate([*done_symbols, np.zeros(0, np.int32)])[order], done_words[order], np.concatenate(undecided)


class PieceEncoder:
    """Ids of texts as the SentencePiece library gives them, found word by word.

    No piece continues after a space has followed something else, so each distinct word is
    encoded once, many at a time.
    """

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.table = MergeTable(self.processor)
        pieces = self.table.symbols
        self._by_word = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self._bytes = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._starts, self._lengths, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _spelled(self, symbols: np.ndarray, points: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids for symbols that are no piece: those of their bytes, or the unknown id.
        ``points`` are the characters of these symbols in order."""
        other = np.flatnonzero(symbols >= self.processor.get_piece_size())
        if not len(other):
            return symbols, word
        unknown = self.processor.unk_id()
        parts = [[self._bytes[b] for b in chr(p).encode()] if self._bytes[0] != unknown else [unknown] for p in points]
        counts = np.ones(len(symbols), np.int64)
        counts[other] = [len(p) for p in parts]
        out = np.repeat(symbols, counts)
        out[np.repeat(symbols >= self.processor.get_piece_size(), counts)] = np.concatenate(parts)
        return out, np.repeat(word, counts)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        of_word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = self.table.of_character[points]
        key = points[:-1] << 32 | points[1:]
        place = np.minimum(np.searchsorted(self.table.joined, key), len(self.table.joined) - 1)
        split = (self.table.joined[place] != key) | (of_word[1:] != of_word[:-1])
        part = np.cumsum(np.append(0, split))
        starts = np.flatnonzero(np.append(True, split))
        lengths = np.diff(np.append(starts, len(points)))
        short = np.repeat(lengths <= LONGEST_IN_ROUNDS, lengths)
        merged, part_of, undecided = merged_in_rounds(symbols[short], part[short], self.table)
        single = np.concatenate([np.flatnonzero(lengths > LONGEST_IN_ROUNDS), undecided])
        if len(single):
            rest = [merged_one_by_one(symbols[starts[p] : starts[p] + lengths[p]].tolist(), self.table) for p in single.tolist()]
            part_of = np.concatenate([part_of, np.repeat(single, [len(r) for r in rest])])
            order = np.argsort(part_of, kind="stable")
            merged, part_of = np.concatenate([merged, *(np.array(r, np.int32) for r in rest)])[order], part_of[order]
        # Characters that are no piece never merge without becoming one.
        alone = points[symbols >= self.processor.get_piece_size()]
        left_over = merged >= self.processor.get_piece_size()
        if left_over.sum() != len(alone):
            raise ValueError("the model has pieces with characters that are no piece themselves")
        ids, part_of = self._spelled(merged, alone, part_of)
        return ids, np.bincount(of_word[starts][part_of], minlength=len(words))

    def _learn(self, words: list[str]) -> None:
        ids, lengths, held, first = [self._ids], [self._lengths], 0, 0
        for last, word in enumerate(words, 1):
            held += len(word)
            if held >= SYMBOLS_AT_ONCE or last == len(words):
                found, counts = self._encode_words(words[first:last])
                ids.append(found)
                lengths.append(counts)
                held, first = 0, last
        self._places.update(zip(words, range(len(self._places), len(self._places) + len(words))))
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)
        self._starts = np.cumsum(self._lengths) - self._lengths

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the place where each text begins and ends."""
        normal = self.processor.normalize(texts)
        split = [self._words.findall(t) if self._by_word else [t] * bool(t) for t in normal]
        if len(self._places) > REMEMBERED_WORDS:
            self._forget()
        new = set().union(*split).difference(self._places)
        if new:
            self._learn(list(new))
        places = np.array(list(map(self._places.__getitem__, chain.from_iterable(split))), np.int64)
        lengths = self._lengths[places]
        ends = np.cumsum(lengths)
        ids = self._ids[np.repeat(self._starts[places] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        words_before = np.cumsum([0, *map(len, split)])
        return ids, np.append(0, ends)[words_before]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """The encoder of this process, with the words that earlier tasks have met."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, ids, decoded`` for each row of ``docs``: the token ids of its whole text by
    the SentencePiece byte-pair model in ``model_file``, and the text that these ids give.

    Begin and end ids are not added.  A null or empty text has no ids and decodes to an
    empty text.  Repeated rows give equal rows, null ids stay, other columns are ignored.
    """
    texts = text_rows(id_and_text(docs, id_col, text_col))
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in in_small_parts(batches):
            ids, bounds = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            found = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            decoded = encoder.processor.decode(found.to_pylist(), num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), found, pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    schema = f"id {dict(texts.dtypes)['id']}, ids array<int>, decoded string"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)
