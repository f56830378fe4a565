"""The gapped-subsequence kernel against a plain computation, letter by letter."""

import collections
import itertools
import tracemalloc
import unicodedata

import numpy as np

from flowlake.llm import string_kernel as kernel

WORDS = ["idiot", "id-i.ot", "Idioot", "worthless", "", "42", "a", "ß", "É", "éa", "漢字かな", "́x", "x" * 16]


def plain_features(word):
    """Weights by three-letter subsequence, for words of up to 16 letters."""
    chars = [c for c in unicodedata.normalize("NFC", word).casefold() if c.isalpha()]
    own = ["edge", *[c if "a" <= c <= "z" else ord(c) % kernel.OTHERS for c in chars], "edge"]
    places = list(itertools.combinations(range(len(own)), 3)) if chars else []
    size = sum(kernel.DECAY ** (2 * (k - i + 1)) for i, _, k in places) ** 0.5
    out = collections.Counter()
    for i, j, k in places:
        out[own[i], own[j], own[k]] += kernel.DECAY ** (k - i + 1) / size
    return out


def test_likeness_equals_shared_subsequences():
    plain = [plain_features(w) for w in WORDS]
    want = [[sum(a[s] * b[s] for s in a) for b in plain] for a in plain]
    assert np.allclose(kernel.likeness(WORDS, kernel.features(WORDS)), want, atol=1e-4)
    assert want[0][0] > 0.9 and abs(want[0][1] - want[0][0]) < 1e-9 and want[0][2] > 5 * want[0][3]


def test_folded_weights_equal_the_sum_over_landmarks():
    marks = kernel.features(WORDS)
    share = np.linspace(-1, 1, len(WORDS))
    decided = kernel.decide(WORDS, share @ marks, -0.5)
    sums = kernel.likeness(WORDS, marks) @ share - 0.5
    assert np.allclose(decided, np.maximum(sums, -0.5), atol=1e-4)  # no word is judged below an empty text
    assert kernel.decide([], share @ marks, -0.5).shape == (0,)


def test_a_long_word_is_as_bad_as_its_worst_part():
    table = kernel.features(["idiot"])[0]
    hidden = "q" * 500 + "idiot" + "q" * 500
    assert kernel.decide([hidden], table, 0.0)[0] > 4 * kernel.decide(["q" * 1005], table, 0.0)[0] + 0.05


def test_training_holds_little_more_than_the_likeness_with_the_landmarks():
    words = ["".join(x) for x in itertools.islice(itertools.product("abcdefghijklmnopqrst", repeat=4), 0, 160_000, 8)]
    target = np.array([1.0 if "a" in w else -1.0 for w in words])
    landmarks = words[::len(words) // 256][:256]
    tracemalloc.start()
    table, bias = kernel.train(words, target, np.ones(len(words)), landmarks)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 4 * (4 * len(words) * len(landmarks))
    assert np.mean((kernel.decide(words, table, bias) > 0) == (target > 0)) > 0.95
