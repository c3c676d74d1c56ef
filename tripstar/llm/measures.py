"""Measures of a text and of each of its lines, for telling prose from boilerplate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripstar.llm.text import covered_by, window_hashes, word_hashes, word_spans

#: Columns of the table of byte classes.
_SYMBOL, _UPPER, _LETTER, _SHOUT, _BAR, _DIGIT, _CHARACTER = range(7)


def _classes() -> np.ndarray:
    table = np.zeros((256, 7), dtype=np.int32)
    table[list(b"#*$%&|<>"), _SYMBOL] = 1
    for b in range(256):
        c = chr(b)
        table[b, _UPPER] = b < 128 and c.isupper()
        table[b, _LETTER] = (b < 128 and c.isalpha()) or b >= 0xC0
        table[b, _DIGIT] = b < 128 and c.isdigit()
        table[b, _CHARACTER] = not 0x80 <= b < 0xC0 and b not in b" \t\n\x0b\x0c\r"
    table[ord("!"), _SHOUT] = 1
    table[ord("|"), _BAR] = 1
    return table


_CLASSES = _classes()

#: What :attr:`Measures.lines` holds for each line.
LINE_FEATURES = (
    "always one",
    "symbols per word",
    "share of letters in upper case",
    "exclamation marks per word",
    "bars per word",
    "digits per character",
    "share of words in repeated passages",
    "equal to an earlier line",
    "ends a sentence",
    "under four words",
    "characters per word",
)


@dataclass
class Measures:
    """Counts over a whole text, the hash of each word, and the features, word count and number of each line with a word."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    lines: np.ndarray
    line_words: np.ndarray
    line_numbers: np.ndarray
    words: np.ndarray

    def document(self) -> np.ndarray:
        """The line features averaged over the words, with the length of the text."""
        if not self.n_words:
            return np.zeros(len(LINE_FEATURES) + 1)
        means = self.line_words @ self.lines / self.n_words
        return np.append(means, np.log1p(self.n_words) / 5)


def measure(data: np.ndarray) -> Measures:
    """Measure a UTF-8 text; an empty one has no words and no lines."""
    starts, ends = word_spans(data)
    n_words = len(starts)
    if not n_words:
        none = np.empty(0, dtype=np.int64)
        return Measures(0, 0, 0, 0, 0, np.empty((0, len(LINE_FEATURES))), none, none, none.astype(np.uint64))
    breaks = np.flatnonzero(data == 10)
    line_start = np.concatenate([[0], breaks + 1])
    line_end = np.concatenate([breaks, [len(data)]])
    sums = np.zeros((len(data) + 1, _CLASSES.shape[1]), dtype=np.int32)
    np.cumsum(_CLASSES[data], axis=0, out=sums[1:])

    hashes = word_hashes(data)
    trigrams = window_hashes(hashes, 3)
    _, index, times = np.unique(trigrams, return_inverse=True, return_counts=True)
    repeated = covered_by(times[index] > 1, 3, n_words) if len(trigrams) else np.zeros(n_words, dtype=bool)

    of_line = np.searchsorted(breaks, starts)
    words = np.bincount(of_line, minlength=len(line_start))
    full = np.flatnonzero(words)
    last_word = np.cumsum(words)[full] - 1
    seen: set[bytes] = set()
    earlier = np.zeros(len(full))
    whole = data.tobytes()
    for k, i in enumerate(full):
        line = whole[line_start[i] : line_end[i]]
        earlier[k] = line in seen
        seen.add(line)

    n = words[full].astype(float)
    counts = (sums[line_end[full]] - sums[line_start[full]]).astype(float)
    chars = np.maximum(counts[:, _CHARACTER], 1)
    lines = np.column_stack(
        [
            np.ones(len(full)),
            np.minimum(counts[:, _SYMBOL] / n, 2),
            counts[:, _UPPER] / np.maximum(counts[:, _LETTER], 1),
            np.minimum(counts[:, _SHOUT] / n, 2),
            np.minimum(counts[:, _BAR] / n, 1),
            counts[:, _DIGIT] / chars,
            np.bincount(of_line, weights=repeated, minlength=len(line_start))[full] / n,
            earlier,
            np.isin(data[ends[last_word] - 1], np.frombuffer(b".!?", dtype=np.uint8)),
            n < 4,
            np.minimum(chars / n, 20) / 10,
        ]
    )
    total = sums[-1]
    counted = int(total[_CHARACTER]), int(total[_SYMBOL]), int(earlier.sum()), int(repeated.sum())
    return Measures(n_words, *counted, lines, words[full], full, hashes)
