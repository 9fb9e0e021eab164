import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewell.llm.token_alignment import align_tokens, aligned
from pricewell.llm.token_counts import byte_symbols

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 300)), st.sets(st.integers(1, 300)), st.booleans())
def test_groups_end_where_both_tokenizations_have_a_boundary(a, b, mostly_alike):
    if mostly_alike:
        b = a ^ {x for x in b if x % 40 == 0}
    a, b = (sorted(x | {301}) for x in (a, b))
    both = sorted(set(a) & set(b))
    assert aligned(np.array(a), np.array(b)).tolist() == [[a.index(x) + 1, b.index(x) + 1] for x in both]


def expected(rows):
    """Every document's result from single tokens, with the tokenizers' own libraries."""
    first = tokenizers.Tokenizer.from_file(BYTE_LEVEL)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    values = {s: i for i, s in enumerate(byte_symbols())}
    groups = {}
    for doc, text in rows:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(values[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, pieces)]
        groups[doc] = []
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in (bytes_a, bytes_b)]
        begin = 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups[doc].append([[i for i, e in zip(side, at) if begin < e <= end] for side, at in zip((a, b), ends)])
            begin = end
    links = {d: [(x, y) for a, b in g for x in a for y in b] for d, g in groups.items()}
    count = Counter(pair for found in links.values() for pair in set(found))
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    return {(d, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links[d]),
             sum(count[p] == best[p[0]] for p in links[d]), sum(count[p] for p in links[d]),
             hashlib.sha256(";".join("|".join(",".join(map(str, s)) for s in x) for x in g).encode()).hexdigest() if g else "")
            for d, g in groups.items()}


def test_alignment_equals_one_token_by_token(documents):
    texts = ["The unbelievable internationalisation of tokenisation.", "Übergrößenträger çà et là", "日本語 😀 text", "a▁b",
             "<|endoftext|> and </s> are text", "  two  spaces\n\tand a tab ", "", None, "aaaaaaaaaaaaaaaaaaaaaaaaaa" * 20,
             "the same text", "the same text", "the other text " * 400]
    rows = list(enumerate(texts))
    for common in (500_000, 3):
        found = align_tokens(documents(rows), BYTE_LEVEL, PIECES, common_pairs=common)
        assert {tuple(r) for r in found.collect()} == expected(rows)
    assert align_tokens(documents([]), BYTE_LEVEL, PIECES).collect() == []
