"""How a text is written, as a few on-off features: character mix, repetition, length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fxlake.llm.pu_learning import SparseRows
from fxlake.llm.words import mix, text_blocks, word_hashes

# Rates are cut at these limits; a feature says in which step a text's rate falls.
_STEPS = np.array([0.0005, 0.002, 0.005, 0.01, 0.02, 0.04, 0.07, 0.12, 0.2, 0.35, 0.6])
_LENGTHS = 2.0 ** np.arange(2, 16)
# One rate per ASCII character, with letters and digits taken together by kind.
_KINDS = np.arange(256)
_KINDS[ord("a") : ord("z") + 1] = ord("a")
_KINDS[ord("A") : ord("Z") + 1] = ord("A")
_KINDS[ord("0") : ord("9") + 1] = ord("0")
_KINDS[128:] = 128
_REPEATED_WORDS, _REPEATED_PAIRS, _REPEATED_LINES, _WORD_LENGTH, _WORDS = range(129, 134)
FEATURES = 134 * 16
_LINE_BREAK = np.arange(256) == 10


def _repeated(hashes: np.ndarray) -> float:
    return 1 - len(np.unique(hashes)) / len(hashes) if len(hashes) else 0.0


def style_features(texts: pa.Array | pa.ChunkedArray) -> SparseRows:
    """The style of each text; null counts as empty."""
    rows = []
    for _, data, offsets in text_blocks(texts):
        words, word_at = word_hashes(data, offsets)
        lines, line_at = word_hashes(data, offsets, _LINE_BREAK)
        kinds = _KINDS[data]
        for i in range(len(offsets) - 1):
            size = offsets[i + 1] - offsets[i]
            own = words[word_at[i] : word_at[i + 1]]
            pairs = mix(own[:-1]) + own[1:]
            rates = np.zeros(134)
            rates[:129] = np.bincount(kinds[offsets[i] : offsets[i + 1]], minlength=129) / max(size, 1)
            rates[_REPEATED_WORDS] = _repeated(own)
            rates[_REPEATED_PAIRS] = _repeated(pairs)
            rates[_REPEATED_LINES] = _repeated(lines[line_at[i] : line_at[i + 1]])
            steps = np.searchsorted(_STEPS, rates, side="right")
            steps[_WORD_LENGTH] = min(15, int(size / max(len(own), 1)))
            steps[_WORDS] = np.searchsorted(_LENGTHS, len(own))
            rows.append(np.arange(134) * 16 + steps)
    return SparseRows.from_lists(rows, [np.full(134, 0.1)] * len(rows))
