"""Secrets in documents: known forms, and strings that look like them."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.automata import ALPHABET, FormatAutomaton
from fxlake.llm.batches import in_small_parts, text_rows
from fxlake.llm.text_classifier import id_and_text

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Strings that may be a secret without a known form.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# In this order where spans start together; "format" is what the automata add.
KINDS = ("assign", "access", "hex", "format")
# Most examples of a kind, and of ordinary strings, that an automaton is inferred from.
MOST_EXAMPLES = 400
# Most characters of all examples of a kind together.
MOST_CHARACTERS = 40_000
# How much likelier a candidate must be as a credential than as an ordinary string, as the
# log of the ratio, in all and per character.
LEAST_RATIO = 12.0
LEAST_RATIO_PER_CHARACTER = 0.4
MASK = "[SECRET]"

Span = tuple[int, int, int, int]  # start, place of the kind in KINDS, end, start of the secret itself
SPANS = "array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint>>"


def known_spans(text: str) -> list[Span]:
    """Spans of the known forms, in order of start and kind."""
    spans = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 8]
    for place, form in ((1, ACCESS), (2, HEX)):
        spans += [(m.start(), place, m.end(), m.start()) for m in form.finditer(text)]
    return sorted(spans)


def uncovered(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Candidates that touch none of the spans, which are in order of their start."""
    place, reached = 0, 0
    for found in CANDIDATE.finditer(text):
        while place < len(spans) and spans[place][0] < found.end():
            reached = max(reached, spans[place][2])
            place += 1
        if reached <= found.start():
            yield found


class SecretFinder:
    """Finds known forms, and candidates that the automata of known secrets explain better
    than the automaton of ordinary strings, or mere chance, does."""

    def __init__(self, credentials: dict[str, list[str]], ordinary: list[str]):
        self._formats = [FormatAutomaton(examples) for _, examples in sorted(credentials.items()) if examples]
        # Strings that have the format of a credential tell nothing about ordinary ones.
        self._ordinary = FormatAutomaton([x for x in ordinary if not self._has_format(x)])

    def _has_format(self, candidate: str, least: float = -math.inf) -> bool:
        """Whether a format explains the candidate with a log chance of ``least`` or more,
        and better than a random string."""
        least = max(least, -math.log(ALPHABET) * len(candidate))
        return any(f.log_likelihood(candidate) >= least for f in self._formats)

    def looks_secret(self, candidate: str) -> bool:
        usual = self._ordinary.log_likelihood(candidate)
        return self._has_format(candidate, usual + max(LEAST_RATIO, LEAST_RATIO_PER_CHARACTER * len(candidate)))

    def spans(self, text: str) -> list[Span]:
        known = known_spans(text)
        added = [(m.start(), 3, m.end(), m.start()) for m in uncovered(text, known) if self.looks_secret(m.group())]
        return sorted(known + added)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_small_parts(batches):
        found = set()
        for text in batch.column("text").to_pylist():
            if text:
                known = known_spans(text)
                found.update((KINDS[kind], text[start:end]) for _, kind, end, start in known)
                found.update(("ordinary", m.group()) for m in uncovered(text, known))
        kinds, values = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())], ["kind", "value"])


def learn_secrets(texts: DataFrame, labelled: DataFrame | None = None) -> SecretFinder:
    """A finder whose automata are inferred from the known forms found in all of ``texts``
    (column ``text``) and from ``labelled`` credentials (``kind, value``).

    Of each kind, and of other long strings, the first ``MOST_EXAMPLES`` distinct values by
    hash are used, as far as they have ``MOST_CHARACTERS`` together.  Each is used whole.
    """
    found = texts.select("text").mapInArrow(_examples, "kind string, value string")
    if labelled is not None:
        found = found.unionAll(labelled.select("kind", "value").dropna())
    order = Window.partitionBy("kind").orderBy("order", "value")
    # Spark keeps only the first rows of each kind before it brings them together.
    chosen = (
        found.where(F.char_length("value") <= MOST_CHARACTERS)
        .distinct()
        .withColumn("order", F.xxhash64("value"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= MOST_EXAMPLES)
        .withColumn("characters", F.sum(F.char_length("value")).over(order))
        .where(F.col("characters") <= MOST_CHARACTERS)
    )
    examples: dict[str, list[str]] = {}
    for row in chosen.orderBy("kind", "place").collect():
        examples.setdefault(row.kind, []).append(row.value)
    ordinary = examples.pop("ordinary", [])
    return SecretFinder(examples, ordinary)


def secret_spans(
    docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``<id_col>, spans`` for each row of ``docs``: what looks like a secret, in order.

    A span has ``kind, start, end`` in characters, end exclusive, and ``secret_start``, where
    the secret itself begins.  Known forms are assignments of 8 characters or more to a name
    such as ``password``, access keys, and hexadecimal strings of 32 digits or more; kind
    ``format`` marks other strings of 20 characters or more that are likely by the automata
    of ``learn_secrets``.

    A null or empty text has no spans; repeated rows have equal ones; null ids stay; other
    columns are ignored.
    """
    texts = text_rows(id_and_text(docs, id_col, text_col))
    finder = docs.sparkSession.sparkContext.broadcast(learn_secrets(texts, labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), *((n, pa.int64()) for n in ("start", "end", "secret_start"))]))
        for batch in in_small_parts(batches):
            rows = [
                [{"kind": KINDS[k], "start": a, "end": b, "secret_start": s} for a, k, b, s in finder.value.spans(t or "")]
                for t in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, kind)], ["id", "spans"])

    return texts.mapInArrow(run, f"id {dict(texts.dtypes)['id']}, spans {SPANS}").withColumnRenamed("id", id_col)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every secret replaced by ``MASK``; what overlaps is replaced at once."""
    parts, at = [], 0
    for start, end in sorted((secret, end) for _, _, end, secret in spans):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars``, if there, brought up to
    date in those rows.  All rows and columns stay."""
    docs = text_rows(docs)
    finder = docs.sparkSession.sparkContext.broadcast(learn_secrets(docs, labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            columns = {name: batch.column(name) for name in batch.schema.names}
            texts = columns["text"].to_pylist()
            changed = {i: masked(t, spans) for i, t in enumerate(texts) if t and (spans := finder.value.spans(t))}
            if changed:
                columns["text"] = pa.array([changed.get(i, t) for i, t in enumerate(texts)], columns["text"].type)
                if "n_chars" in columns:
                    sizes = columns["n_chars"].to_pylist()
                    sizes = [len(changed[i]) if i in changed else n for i, n in enumerate(sizes)]
                    columns["n_chars"] = pa.array(sizes, columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, docs.schema)
