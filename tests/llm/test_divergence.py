"""Word use of sources against a plain calculation with Python's whole numbers. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from hubscope.llm import divergence
from hubscope.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def plain(rows):
    counts, documents, totals = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        totals[lang or ""].update(terms)
        documents[lang or ""].update(set(terms))
    kept = {x: [t for t in totals[x] if documents[x][t] >= 10] for x in totals}

    def shares(lang, own):
        total = sum(own[t] for t in kept[lang])
        return {t: 1 + 1_000_000_000 * (own[t] + 2) // (total + 2 * len(kept[lang])) for t in kept[lang]}
    out = []
    for (lang, source), own in counts.items():
        p, q = shares(lang, own), shares(lang, totals[lang])
        parts = {"pair": [(o, sum((p[t] - r[t]) ** 2 // (p[t] + r[t]) for t in kept[lang])) for (x, o), c in counts.items()
                          if x == lang and o != source for r in [shares(lang, c)]],
                 "term": [(t, (p[t] - q[t]) ** 2 // (p[t] + q[t])) for t in kept[lang] if own[t] and p[t] > q[t]]}
        for part, items in parts.items():
            ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, *x, i + 1) for i, x in enumerate(ranked[:10] if part == "term" else ranked)]
    return sorted(out)


def test_all_pairs_and_terms_match_a_plain_calculation(spark):
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mi", "é", "漢", "tus", "vo") for b in ("n", "r", "s", "", "lam", "dor", "x", "q")]
    rows = [(None, None, None), ("", "en", "a"), ("1 2 3", "xx", "only"), ("", "yy", "b"), ("", "yy", None)]
    for i in range(500):
        pool = words[: 5 + i % 50]
        rows.append(("-".join(rng.choices(pool, k=rng.randrange(1, 80))), rng.choice(["en", "en", "en", "de", None]), rng.choice(["a", "a", "b", "c", "d", None])))
    rows += rows[20:40]
    table = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], SCHEMA).repartition(3)
    assert sorted(map(tuple, source_divergence(table).collect())) == plain(rows)
    assert source_divergence(table.limit(0)).collect() == []


def test_counts_are_handed_on_within_a_batch(monkeypatch):
    monkeypatch.setattr(divergence, "MAX_COUNTED", 50)
    batch = pa.record_batch([pa.array(["en"] * 40), pa.array(["a", "b"] * 20), pa.array([f"all {'x' * (i + 1)} {'y' * (i + 1)}" for i in range(40)])],
                            names=["lang", "source", "text"])
    out = list(divergence._term_counts(iter([batch])))
    assert len(out) > 2 and max(b.num_rows for b in out) <= 53
    counts = Counter()
    for b in out:
        for row in b.to_pylist():
            counts[row["source"], row["term"]] += row["n"]
    assert counts["a", "all"] == counts["b", "all"] == 20 and sum(counts.values()) == 120
