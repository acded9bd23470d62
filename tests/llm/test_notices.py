"""Licence notices against a plain word-by-word search. All texts are made up for the tests."""

import random
import re

from hubscope.llm.notices import PHRASES, Notice, NoticeFinder, find_notices, notice_digest

SCHEMA = "doc_id long, text string, matches string, n_words int"


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, n.label) for n in PHRASES for i in range(len(words)) if words[i:i + len(n.phrase.split())] == n.phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_exact_phrases_are_found_at_every_place(spark):
    rng = random.Random(5)
    tokens = ["under", "the", "MIT", "license", "Apache", "License,", "Version", "2", "cc", "by-", "NC", "é", "x-y", "\n", "under the MIT license.", "CC BY-NC", "2.0"]
    texts = [None, "", "--", "CC BY-NC CC BY-NC", "under the mit licenses", "sunder the MIT License", *(" ".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(300)),
             "words " * 30000 + "released under the MIT License"]
    rows = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in notice_digest(find_notices(rows.union(rows.limit(1)))).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(","))) and 0 <= r.score <= 1
    assert find_notices(rows.limit(0)).collect() == []


def test_misspelt_notices_are_found_and_the_closest_licence_wins():
    own = NoticeFinder((Notice("a", "licensed under cc by sa 4 0", 1), Notice("b", "licensed under cc by nd 4 0", 1), Notice("c", "permission is hereby granted free of charge", 4)))

    def labels(text):
        return [(m["label"], m["edits"]) for m in own.matches(text)[1]]

    assert labels("Licensed under CC BY-SA 4.0") == [("a", 0)]
    assert labels("Licenced under CC BY-ND 4.0; licensed under CC BY-ND 4.0") == [("b", 1), ("b", 0)]
    assert labels("Permision is herby granted, free off charge") == [("c", 3)]
    assert labels("permission was never granted for free") == []


def test_no_tolerated_error_is_missed():
    phrase, rng = "released under the mit license", random.Random(2)
    own = NoticeFinder((Notice("mit", phrase, 2),))
    for _ in range(400):
        text = phrase
        for _ in range(2):
            at = rng.randrange(1, len(text) - 1)
            text = text[:at] + rng.choice(["", "q", "q" + text[at]]) + text[at + 1:]
        found = own.matches(f"some words {text} more words")[1]
        assert len(found) == 1 and found[0]["edits"] <= 2, text
