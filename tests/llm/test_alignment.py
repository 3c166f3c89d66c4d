"""Token alignment against whole texts encoded by the tokenizers themselves and compared range by range."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from pitwall.llm.alignment import _spelled_bytes, align_documents, count_pairs, count_planes, encode_planes, index_pairs

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def encoders():
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def ranges(spelled):
    ends = np.cumsum([len(x) for x in spelled]).tolist()
    return list(zip([0, *ends], ends))


def by_hand(rows, encoders):
    a, b = encoders
    spelled, found, counts = _spelled_bytes(), [], Counter()
    for _, text in rows:
        links, groups = [], []
        if text:
            code = a.encode(" " + text, add_special_tokens=False)
            ids_b = b.encode(text)
            bytes_a = [bytes(map(spelled.get, t)) for t in code.tokens]
            bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                at_a, at_b = ranges(bytes_a), ranges(bytes_b)
                links = [(i, j) for i, (s, e) in zip(code.ids, at_a) for j, (t, f) in zip(ids_b, at_b) if s < f and t < e]
                cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
                for low, high in zip([0, *cuts], cuts):
                    groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, at) if low <= s and e <= high)
                                           for ids, at in ((code.ids, at_a), (ids_b, at_b))))
        counts.update(links)
        found.append((links, groups, (len(code.ids), len(ids_b)) if links else (0, 0)))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return counts, [(doc_id, *sizes, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                     hashlib.sha256(";".join(groups).encode()).hexdigest() if links else "")
                    for (doc_id, _), (links, groups, sizes) in zip(rows, found)]


def invented(n):
    rng = random.Random(3)
    parts = ["the", "Thorough", "ing", " ", "  ", "\n", "\t", "\r\n", ";\r", "é", "ñandú", "中文", " ", "　", " ", "\x1c",
             "\x85", "'s", "'re ", "12345", "<|endoftext|>", "<s>", "🙂", "a.\n\nB", "x" * 40, "}\r\n", "́", "...", "\x00", "ſ"]
    rows = [(i, "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 40)))) for i in range(n)]
    return rows + [(None, "no id here"), (7, "the same id"), (7, "the same id"), (501, ""), (502, None), (503, "a ▁ b"), (504, " "),
                   (505, "  "), (506, "\n"), (507, "word "), (508, "word\n"), (509, "wörd many times " * 400)]


def test_rows_equal_those_of_whole_texts(spark, encoders):
    rows = invented(150)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, links string").repartition(3)
    counts, expected = by_hand(rows, encoders)
    got = [tuple(r) for r in align_documents(docs, *FILES).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    size_b = encoders[1].get_piece_size()
    pairs = {divmod(r["pair"], size_b): r["links"] for r in count_pairs(index_pairs(docs, *FILES)).collect()}
    assert pairs == dict(counts)


def test_an_empty_table(spark):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_planes_count_links_and_documents():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 50 * 4096, 3000))
    pairs, docs, times = keys // 4096, keys % 4096, rng.integers(1, 70, len(keys))
    links, documents = count_planes(encode_planes(pairs, docs, times), 50)
    assert links.tolist() == np.bincount(pairs, times, 50).astype(int).tolist()
    assert documents.tolist() == np.bincount(pairs, minlength=50).tolist()
