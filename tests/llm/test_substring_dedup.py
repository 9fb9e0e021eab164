import random
import re
from collections import Counter

import pytest

from pricewell.llm.substring_dedup import remove_repeated_passages


def expected(texts, passage):
    """What is left of each text when all windows of all texts are compared."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = Counter(tuple(w[i:i + passage]) for w in split for i in range(len(w) - passage + 1))
    gone = [{k for i in range(len(w) - passage + 1) if windows[tuple(w[i:i + passage])] > 1 for k in range(i, i + passage)}
            for w in split]
    return [(None if t is None else " ".join(x for i, x in enumerate(w) if i not in g), len(w), len(g))
            for t, w, g in zip(texts, split, gone)]


@pytest.mark.parametrize("group_pieces", [20_000, 8])
def test_every_repeated_passage_goes_and_nothing_else(documents, group_pieces):
    draw = random.Random(5)

    def prose(n):
        return [draw.choice("abcdefghijklmnopqrstuvwxyz") + str(draw.randrange(60)) for _ in range(n)]

    shared, near = prose(50), prose(80)
    texts = [" ".join(prose(draw.randrange(60)) + shared[draw.randrange(16):] + prose(20)) for _ in range(12)]
    texts += [" ".join(near[:k] + ["changed"] + near[k + 1:]) for k in (3, 34, 35, 44, 79)]
    texts += [" ".join(prose(34))] * 2 + [" ".join(prose(35))] * 2  # just too short, and just long enough
    texts += [" ".join(["la"] * 200), "\t".join(near[:36]), " ".join(near[:40]).upper(), None, None, "", " \n ", "é ü " * 36]
    docs = documents(list(enumerate(texts))).withColumnRenamed("source", "text_hash")
    found = remove_repeated_passages(docs, group_pieces=group_pieces).orderBy("doc_id")
    assert found.columns == [*docs.columns, "passages"]
    assert [(r.text, *r.passages) for r in found.collect()] == expected(texts, 35)


def test_rows_without_ids_repeated_rows_and_empty_tables(documents):
    text = " ".join(f"w{i}" for i in range(40))
    found = remove_repeated_passages(documents([(None, text), (None, text), (1, "short"), (1, "short")])).collect()
    assert sorted((r.text, *r.passages) for r in found) == [("", 40, 40), ("", 40, 40), ("short", 1, 0), ("short", 1, 0)]
    assert remove_repeated_passages(documents([])).collect() == []
