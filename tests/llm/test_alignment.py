"""Aligning two tokenizers against a brute-force version that compares every pair of tokens of a text."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from shoplake.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
#: Made up for the test: repeats, special tokens as text, other scripts, and text that a vocabulary doesn't keep.
TEXTS = ["The tokens of a text.", "The tokens of a text.", "An <|endoftext|> </s> <0x41> in   spaces \n\n", "日本語 und Übergrößen 🙂🙂", "a▁b", "", None, " ", "x",
         "no and " * 3000, "\n" * 60000 + "end", "\x00 \x1f"]


def brute_force(rows):
    """Results by doc_id from the libraries' own encoders and a comparison of all pairs within a text."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_side.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte = lambda c: ord(c) if ord(c) < 256 else rest[ord(c) - 256]
    aligned = []
    for doc, text in rows:
        text = text or ""
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        spans = []
        for tokens in ([bytes(map(byte, a_side.id_to_token(i))) for i in a],
                       [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]):
            ends = np.cumsum([0, *map(len, tokens)]).tolist()
            spans.append(list(zip(ends, ends[1:])))
            if text and b"".join(tokens) != (" " + text).encode():
                a = b = []
        aligned.append((doc, a, b, spans if a else [[], []]))
    links = {k: [(a[i], b[j]) for i, (s, e) in enumerate(ends[0]) for j, (t, f) in enumerate(ends[1]) if s < f and t < e] for k, (_, a, b, ends) in enumerate(aligned)}
    counts = Counter(pair for own in links.values() for pair in set(own))
    top = {}
    for (x, _), n in counts.items():
        top[x] = max(top.get(x, 0), n)
    found = []
    for k, (doc, a, b, (one, two)) in enumerate(aligned):
        shared = sorted({e for _, e in one} & {e for _, e in two})
        groups = [([x for x, (_, e) in zip(a, one) if low < e <= high], [x for x, (_, e) in zip(b, two) if low < e <= high]) for low, high in zip([0, *shared], shared)]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        found.append((doc, len(a), len(b), len(shared), len(links[k]), sum(len(x) * len(y) for x, y in groups),
                      sum(counts[p] == top[p[0]] for p in links[k]), sum(counts[p] for p in links[k]), text))
    return found


@pytest.mark.parametrize("block", [100, 1 << 23])
def test_every_pair_of_tokens(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "PRODUCT_BYTES", min(block, alignment.PRODUCT_BYTES))
    rows = [(i, t[:400] if t and len(t) > 50000 and t[0] != "\n" else t) for i, t in enumerate(TEXTS)]
    rows = [(i, t if not t or len(t) < 30000 else t[-500:]) for i, t in rows] + [(None, "x"), (8, "x")]
    docs = spark.createDataFrame([(i, t, 1, "odd") for i, t in rows], "doc_id long, text string, block int, link string")
    found = [tuple(r) for r in alignment.align_tokenizers(docs, *FILES).collect()]
    assert sorted(found, key=repr) == sorted(brute_force(rows), key=repr)
    assert alignment.align_tokenizers(docs.where("false"), *FILES).count() == 0


def test_long_white_space_is_encoded():
    side = alignment.byte_level(open(FILES[0], "rb").read())
    text = "\n" * 300_000 + "end"
    assert side.lengths[side.encode(text)].sum() == len(text) + 1


def test_product_of_sparse_matrices():
    draw = np.random.default_rng(5)
    left, right = (draw.random((7, 9)) < 0.3), (draw.random((9, 8)) < 0.3)
    rows = lambda m: alignment.Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1])
    found = np.zeros((7, 8), bool)
    found[alignment.product(rows(left), rows(right))] = True
    assert (found == ((left.astype(int) @ right) > 0)).all()
    assert (rows(left).transposed(9).columns == rows(left.T).columns).all()
