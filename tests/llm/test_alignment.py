"""Token alignment against a plain comparison of both tokenizers' byte borders. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce

import pytest

from hubscope.llm import alignment
from hubscope.llm.alignment import RANGE_CHARS, Aligner, align_documents

ODD = [None, "", " ", "a", "a  b\n c", "tab\there  \n x", "x \n  y", "it's  'll", "trail ", "trail  ", "  lead", "é à", "漢字 x 漢", "▁x y", "x▁ y",
       "<s> hi </s> <|endoftext|> <0x41> <unk>", "a\x00 b", "\x85 q", "it's hi", "it's hi", "\U0001F600 ok\U0001F600"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(own: Aligner, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of a whole text, from one call of each tokenizer."""
    if not text:
        return []
    raw, out = f" {text}".encode(), defaultdict(lambda: ([], []))
    sides = [(own.a.encode(f" {text}", add_special_tokens=False).ids, own.a_bytes), (own.b.encode(text), own.b_bytes)]
    if any(b"".join(table[i] for i in ids) != raw for ids, table in sides):
        return []
    ends = []
    for ids, table in sides:
        at = 0
        ends.append([at := at + len(table[i]) for i in ids])
    common = sorted(set(ends[0]) & set(ends[1]))
    for k in (0, 1):
        g = 0
        for i, end in zip(sides[k][0], ends[k], strict=True):
            while common[g] < end:
                g += 1
            out[g][k].append(i)
    return [out[g] for g in sorted(out)]


def written(groups) -> str:
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_every_document_matches_the_tokenizers(spark, paths):
    own, rng = Aligner(*paths), random.Random(7)
    words = ["plain", "words,", "Über", "x1", "it's", "\n\n", "(and)", "  ", "more."]
    long = " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(RANGE_CHARS // 3))
    texts = [*ODD, long, long + " end", "x" * (RANGE_CHARS + 5) + " y", *(" ".join(rng.choices(words, k=30)) for _ in range(40))]
    groups = [plain_groups(own, t) for t in texts]
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    held = Counter(p for x in links for p in x)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    want = [(i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(x.values()), sum(n for p, n in x.items() if held[p] == most[p[0]]),
             sum(n * held[p] for p, n in x.items()), hashlib.sha256(written(g).encode()).hexdigest() if g else "")
            for i, (g, x) in enumerate(zip(groups, links, strict=True))]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, block string, n_a int").repartition(3)
    assert sorted(map(tuple, align_documents(rows, *paths).collect())) == want
    assert align_documents(rows.limit(0), *paths).collect() == []


def test_fragments_join_in_any_order_and_at_any_place(paths):
    own, rng = Aligner(*paths), random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", " ", "  ", "\n", "'s", "é", "1", "漢", ".", " \n"]) for _ in range(rng.randrange(1, 50)))
        borders = sorted({0, len(text) + 1, *(rng.randrange(len(text) + 1) for _ in range(4))})
        parts = [own.fragment(f" {text}"[a:b]) for a, b in zip(borders, borders[1:], strict=False)]
        k = rng.randrange(len(parts))
        whole = own.join(reduce(own.join, parts[:k]), reduce(own.join, parts[k:])) if k else reduce(own.join, parts)
        assert own.closed(whole) == written(plain_groups(own, text))


def test_a_small_memory_changes_nothing(spark, paths, monkeypatch):
    rows = spark.createDataFrame([(i, f"text {i % 7} of {i} words") for i in range(1500)], "doc_id long, text string").coalesce(1)
    want = sorted(map(tuple, align_documents(rows, *paths).collect()))
    run = alignment._summaries
    limits = {"BLOCK_CHARS": 5000, "MAX_REMEMBERED": 50}

    def small(*args):
        inner = run(*args)

        def limited(batches):
            for name, value in limits.items():
                setattr(alignment, name, value)
            return inner(batches)
        return limited
    monkeypatch.setattr(alignment, "_summaries", small)
    assert sorted(map(tuple, align_documents(rows, *paths).collect())) == want
