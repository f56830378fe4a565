"""A support vector machine over words with a gapped-subsequence kernel.

Two words are alike if they share many three-letter subsequences, close
together (Lodhi et al., "Text Classification using String Kernels", JMLR 2002).
Letters put in between only weaken a match, so `id-i.ot` stays near `idiot`.
Nystroem's method maps words to their likeness with a set of landmark words; a
linear machine is trained there. Its decision folds into one weight for each
subsequence, so scoring a word needs no landmark.
"""

from __future__ import annotations

import functools
import itertools
import unicodedata
from collections.abc import Iterator

import numpy as np

DECAY = 0.7  # for each letter that a subsequence spans
LONGEST = 18  # longer words are read in overlapping windows of this size
OTHERS = 13  # numbers that letters other than a to z share
EDGE = 26 + OTHERS  # marks a word's ends
LETTERS = EDGE + 1
SHAPES = LETTERS ** 3
MARKS = 64  # landmarks that words are compared with at once
BLOCK = 2048  # words that a fit takes at once


UNSEEN, NO_LETTER = -2, -1
_NUMBERS = np.full(0x110000, UNSEEN, np.int8)  # by code point, filled as characters turn up
_NUMBERS[ord("\n")] = EDGE


def _number(code: int) -> int:
    """The number of a character; letters outside a to z share a few."""
    char = chr(code)
    return NO_LETTER if not char.isalpha() else code - 97 if "a" <= char <= "z" else 26 + code % OTHERS


def _letters(words: list[str]) -> np.ndarray:
    """The letters of all words as numbers, without case, each word between two marks; other characters are left out."""
    text = unicodedata.normalize("NFC", "\n" + "\n\n".join(words) + "\n").casefold()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    numbers = _NUMBERS[codes]
    if len(new := np.unique(codes[numbers == UNSEEN])):
        _NUMBERS[new] = [_number(int(c)) for c in new]
        numbers = _NUMBERS[codes]
    return numbers[numbers != NO_LETTER]


@functools.cache
def _places(length: int) -> tuple[np.ndarray, np.ndarray]:
    """All ways to choose three places in a word, and their weights, scaled so that a word's own likeness is near 1."""
    at = np.array(list(itertools.combinations(range(length), 3)), np.int64).reshape(-1, 3)
    weight = DECAY ** (at[:, 2] - at[:, 0] + 1)
    return at, (weight / np.sqrt((weight ** 2).sum())).astype(np.float32) if len(at) else weight


def _windows(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By length, the words' numbers and letters; a long word is in there several times. Words hold no line breaks."""
    if not words:
        return
    letters = _letters(words)
    marks = np.flatnonzero(letters == EDGE)
    first, size = marks[::2], marks[1::2] - marks[::2] + 1
    step = LONGEST // 2
    times = np.where(size > LONGEST, -(-(size - step) // step), 1)
    rows = np.repeat(np.arange(len(words)), times)
    skip = (np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)) * step
    start, length = first[rows] + skip, np.minimum(LONGEST, size[rows] - skip)
    for n in np.unique(length[length >= 3]).tolist():
        own = np.flatnonzero(length == n)
        yield n, rows[own], letters[start[own][:, None] + np.arange(n)].astype(np.int32)


def _shapes(parts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The subsequences of words of one length."""
    a, b, c = (parts[:, at[:, k]] for k in range(3))
    return (a * LETTERS + b) * LETTERS + c


def features(words: list[str]) -> np.ndarray:
    """Each word's weight on every subsequence."""
    out = np.zeros((len(words), SHAPES), np.float32)
    for length, rows, parts in _windows(words):
        at, weight = _places(length)
        np.add.at(out, (rows[:, None], _shapes(parts, at)), weight)
    return out


def likeness(words: list[str], marks: np.ndarray) -> np.ndarray:
    """The kernel between words and landmarks, given the landmarks' features: only subsequences that a word has are read."""
    out = np.zeros((len(words), len(marks)), np.float32)
    for first in range(0, len(marks), 64):  # a few landmarks at a time: their weights are copied, side by side
        columns, part = np.ascontiguousarray(marks[first:first + 64].T), out[:, first:first + 64]
        for length, rows, parts in _windows(words):
            at, weight = _places(length)
            step = max(1, 20_000 // len(at))
            for k in range(0, len(rows), step):
                np.add.at(part, rows[k:k + step], weight @ columns[_shapes(parts[k:k + step], at)])
    return out


def decide(words: list[str], table: np.ndarray, bias: float) -> np.ndarray:
    """The machine's decision for each word, the bias at least; for a long word, the highest of its windows."""
    out = np.full(len(words), bias, np.float32)
    table = table.astype(np.float32)
    for length, rows, parts in _windows(words):
        at, weight = _places(length)
        step = max(1, 500_000 // len(at))
        for k in range(0, len(rows), step):
            found = table.take(_shapes(parts[k:k + step], at)) @ weight + bias
            np.maximum.at(out, rows[k:k + step], found)
    return out


def _among(landmarks: list[str]) -> np.ndarray:
    """The kernel among landmarks; their features are held no longer than this takes."""
    marks = features(landmarks)
    return (marks @ marks.T).astype(np.float64)


def _alike(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The kernel between words and landmarks; the features of a few landmarks are held at a time."""
    out = np.empty((len(words), len(landmarks)), np.float32)
    for k in range(0, len(landmarks), MARKS):
        out[:, k:k + MARKS] = likeness(words, features(landmarks[k:k + MARKS]))
    return out


def train(words: list[str], target: np.ndarray, weight: np.ndarray, landmarks: list[str],
          cost: float = 10.0, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Fit a squared-hinge machine to words with targets 1 and -1; returns the subsequences' weights and the bias.

    Of all words only the likeness with the landmarks is held; the sums of a fit are taken block by block.
    """
    values, vectors = np.linalg.eigh(_among(landmarks))
    keep = values > 1e-4 * values.max()
    # Nystroem: likeness with the landmarks, made independent. The last row and column are the bias.
    root = np.zeros((len(landmarks) + 1, np.count_nonzero(keep) + 1))
    root[:-1, :-1], root[-1, -1] = vectors[:, keep] / np.sqrt(values[keep]), 1
    alike = _alike(words, landmarks)
    w, ridge = np.zeros(root.shape[1]), np.append(np.ones(root.shape[1] - 1), 1e-3)
    for _ in range(rounds):  # Newton steps: a least-squares fit to the words within the margin
        square, side, folded = np.zeros((len(root), len(root))), np.zeros(len(root)), root @ w
        for k in range(0, len(words), BLOCK):
            x = np.column_stack([alike[k:k + BLOCK], np.ones(len(alike[k:k + BLOCK]))])
            goal = target[k:k + BLOCK]
            near = goal * (x @ folded) < 1
            part = x[near] * (cost * weight[k:k + BLOCK][near])[:, None]
            square += part.T @ x[near]
            side += part.T @ goal[near]
        new = np.linalg.solve(root.T @ square @ root + np.diag(ridge), root.T @ side)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    *shares, bias = root @ w
    table = sum(np.array(shares[k:k + MARKS]) @ features(landmarks[k:k + MARKS]) for k in range(0, len(landmarks), MARKS))
    return table, float(bias)
