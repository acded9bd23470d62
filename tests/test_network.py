"""Influence and recommendations against direct calculations. All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np

from hubscope.operators.influence import follow_influence
from hubscope.plans.network import recommend


def test_influence_solves_the_equations(spark):
    rng = random.Random(1)
    pairs = [(f"u{int(rng.random() ** 2 * 40)}", f"u{int(rng.random() ** 3 * 50)}") for _ in range(300)] + [("solo", "solo"), ("u1", "idle")]
    edges = {(a, b) for a, b in pairs if a != b}
    users = sorted({x for p in pairs for x in p})
    out, followers, place = Counter(a for a, _ in edges), Counter(b for _, b in edges), {u: i for i, u in enumerate(users)}
    walk = np.full((len(users), len(users)), 0.15 / len(users))
    for u in users:
        walk[:, place[u]] += 0 if out[u] else 0.85 / len(users)
    for a, b in edges:
        walk[place[b], place[a]] += 0.85 / out[a]
    values, vectors = np.linalg.eig(walk)
    exact = np.real(vectors[:, np.argmax(np.real(values))])
    exact /= exact.sum()
    got = {r.login: r for r in follow_influence(spark.createDataFrame(pairs + pairs[:20], "follower string, followee string")).collect()}
    assert sorted(got) == users and abs(sum(r.score for r in got.values()) - 1) < 1e-6
    for u in users:
        assert got[u].followers == followers[u] and abs(got[u].score / exact[place[u]] - 1) < 1e-3
    assert follow_influence(spark.createDataFrame([], "follower string, followee string")).collect() == []


def test_recommendations_follow_what_others_starred_together(spark, tmp_path):
    rng, rows = random.Random(4), []
    for u in range(400):
        # Two communities, each with repositories of its own, and a few that everyone knows.
        names = rng.sample([f"{'ab'[u % 2]}/{i}" for i in range(40)], 12) + rng.sample([f"all/{i}" for i in range(6)], 2)
        rng.shuffle(names)
        rows += [(f"u{u}", n, "starred", dt.datetime(2024, 1, 1) + dt.timedelta(days=k)) for k, n in enumerate(names)]
    rows += [("one", "a/1", "starred", None), ("late", "a/1", "starred", None), ("late", "a/0", "starred", None), *rows[:50], ("one", "b/1", "subscribed", None)]
    got = recommend(spark.createDataFrame(rows, "login string, repo string, relation string, starred_at timestamp"), str(tmp_path)).collect()
    stars, last = defaultdict(set), {}
    for login, repo, relation, at in rows:
        if relation == "starred":
            stars[login].add(repo)
            last[login] = min(last.get(login, (1, "")), (-at.timestamp() if at else 0, repo))
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: r["rank"]):
        found[r.login].append(r.repo)
    assert set(found) == {u for u in stars if len(stars[u]) > 1}
    for login, repos in found.items():
        assert len(repos) == len(set(repos)) == 10 and not set(repos) & (stars[login] - {last[login][1]})
    hits = dict(map(tuple, spark.read.parquet(f"{tmp_path}/hits").collect()))
    assert hits["recommended"] == sum(last[u][1] in found[u] for u in found) > 1.2 * hits["popular"]


def test_recommendations_are_made_from_lists_of_numbers(spark, tmp_path):
    rng, rows = random.Random(8), []
    for u in range(150):
        # A few repositories hold most stars, so that their neighbours are counted in several parts.
        names = list(dict.fromkeys(f"r/{int(rng.random() ** 4 * 90)}" for _ in range(rng.choice([1, 4, 9, 60]))))
        rows += [(f"u{u}", n, "starred", dt.datetime(2024, 1, 1) - dt.timedelta(days=k)) for k, n in enumerate(names)]
    got = recommend(spark.createDataFrame(rows, "login string, repo string, relation string, starred_at timestamp"), str(tmp_path)).collect()
    own, stars, near = defaultdict(list), Counter(), Counter()
    for login, repo, _, _ in rows:
        own[login].append(repo)
    known = {u: names[len(names) > 1:] for u, names in own.items()}
    for names in known.values():
        stars.update(names)
        near.update((a, b) for i, a in enumerate(names) for j, b in enumerate(names) if 0 < abs(i - j) <= 3)
    support, total, related = Counter(), sum(stars.values()), defaultdict(list)
    for (a, _), n in near.items():
        support[a] += n
    for (a, b), n in near.items():
        related[a].append((-(n - support[a] * stars[b] / total) / (support[a] + 200), -stars[b], b))
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: r["rank"]):
        found[r.login].append(r.repo)
    assert set(found) == {u for u in own if len(own[u]) > 1}
    for login, repos in found.items():
        score = {b: n / total for b, n in stars.items()}
        for a in known[login][:20]:
            for weight, _, b in sorted(related[a])[:30]:
                score[b] += max(-weight, 0) / 20
        best = sorted((score[b] for b in stars if b not in known[login]), reverse=True)[:10]
        assert not set(repos) & set(known[login]) and np.allclose([score[b] for b in repos], best, atol=1e-12)
    # A row per login and per repository is stored, not one for each pair of them.
    tables = {t: spark.read.parquet(f"{tmp_path}/{t}") for t in ("lists", "related")}
    assert tables["lists"].count() == len(own) and tables["related"].count() <= len(stars)
