import random
import re
from collections import Counter, defaultdict

import numpy as np

from pricewell.llm.source_divergence import compare_sources, difference, gallop, share

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows, min_documents, smoothing, top):
    """The report, from every text's terms held in memory."""
    uses, docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        uses[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    for lang in {key[0] for key in uses}:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        counts = {s: c for (other, s), c in uses.items() if other == lang}
        whole = sum(counts.values(), Counter())

        def shares(count, kept=kept):
            words = sum(count[t] for t in kept) + smoothing * len(kept)
            return {t: 1 + 10**9 * (count[t] + smoothing) // words for t in kept}

        p, q = {s: shares(c) for s, c in counts.items()}, shares(whole)
        for s in p:
            others = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in p if o != s]
            terms = [(q[t] - p[s][t], t) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(others)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


def test_report_equals_one_made_in_memory(spark, documents):
    draw = random.Random(3)
    words = ["Ape", "bee", "cat", "dög", "eel", "x1y", "ÄB", "rare"]
    rows = [(" ".join(draw.choices(words, [9, 7, 5, 5, 3, 2, 2, 0.2], k=draw.randrange(30))), draw.choice("de"), draw.choice("pqr"))
            for _ in range(120)]
    rows += [(None, None, None), ("", "de", "p"), ("ape", "de", None), ("1 2 3", "xx", "only"), ("ape", "yy", "p"), ("bee", "yy", "q")]
    rows += rows[:5]
    docs = documents([(i, *row) for i, row in enumerate(rows)])
    for settings in ((10, 5, 3), (1, 1, 50)):
        found = {tuple(r) for r in compare_sources(docs, min_documents=settings[0], smoothing=settings[1], top=settings[2]).collect()}
        assert found == expected(rows, *settings)
    assert compare_sources(documents([])).collect() == []


def test_merge_prices_shared_one_sided_and_long_skipped_stretches():
    draw = np.random.default_rng(1)
    a = np.sort(draw.choice(100_000, 700, replace=False))
    b = np.sort(draw.choice(100_000, 40_000, replace=False))
    assert (gallop(a, b) == np.searchsorted(b, a)).all()
    x, y = (a, draw.integers(1, 99, len(a))), (b, draw.integers(1, 99, len(b)))
    count_x, count_y = (dict(zip(*(c.tolist() for c in v))) for v in (x, y))
    used = count_x.keys() | count_y.keys()
    total_x, total_y = sum(count_x.values()) + 500_000, sum(count_y.values()) + 500_000
    exact = sum(abs(10**9 * (count_x.get(t, 0) + 5) // total_x - 10**9 * (count_y.get(t, 0) + 5) // total_y) for t in used)
    assert difference(x, y, total_x, total_y) == difference(y, x, total_y, total_x) == (exact, len(used))
    assert share(np.array([7 * 10**14]), 10**15).tolist() == [700_000_001]
