"""Terms that are toxic only together. The texts are made up for the test."""

from __future__ import annotations

import numpy as np

from shelfwise.llm import toxicity


def test_a_pair_of_terms_that_are_each_neutral_alone_is_learnt():
    """Both terms stand in half of the toxic texts and in half of the others, but only in toxic ones together."""
    rng = np.random.default_rng(3)
    texts, labels = [], []
    for i in range(3000):
        toxic, first = i % 4 == 0, i % 8 < 4
        pair = ["groupname", "insult"] if toxic and first else [] if toxic else ["groupname" if first else "insult"]
        texts.append(" ".join([f"t{k}" for k in rng.integers(0, 300, 40)] + pair).encode())
        labels.append(int(toxic))
    machine = toxicity.fit([toxicity.terms_of(t) for t in texts[:2400]], np.array(labels[:2400]))
    assert np.mean((machine.scores(texts[2400:]) >= 0.5) == np.array(labels[2400:])) > 0.95
