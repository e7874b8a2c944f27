"""Collocations against counting by hand, on made-up texts with odd rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from telelake.llm import phrases


def by_hand(rows, least, listed):
    """Rows as the operator returns them, from plain counts of all runs of one to three words."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        longer = [(p, n) for p, n in found.items() if len(p) == 3 and n >= least]
        scored = []
        for phrase, a in found.items():
            if len(phrase) == 1 or a < least or (len(phrase) == 2 and any(
                    phrase in (p[:2], p[1:]) and 100 * n >= 50 * a for p, n in longer)):
                continue
            cuts = [(1000000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, n, phrase.decode(), -a, left, right, total[lang], -score)
                for n, (score, a, phrase, left, right) in enumerate(sorted(scored)[:listed], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_words", [50, 1 << 20])
def test_phrases_equal_counts_by_hand(spark, shard_words):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"W{int(k)}" + "." * int(k > 9) for k in rng.exponential(4, 60)) for _ in range(80)]
    rows = [(("en", "fr", None)[k % 3], text) for k, text in enumerate(texts)]
    rows += [("en", None), (None, ""), ("fr", " \t\r\n"), ("en", "a a a a a a a a a a a a a a, É é\x1cw w1"), ("de", "."), ("en", "w1\tw2  w3 " * 3000)]
    docs = spark.createDataFrame([(k, text, lang, 1) for k, (lang, text) in enumerate(rows)], "doc_id long, text string, lang string, n int")
    found = phrases.collocations(docs.repartition(3), least=5, listed=40, shard_words=shard_words)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 5, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0
