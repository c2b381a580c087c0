from collections import Counter

from graphloom.operators import graph as G
from tests.conftest import edges_df


def _expected(edges, n=10):
    follows = {}
    for a, b in edges:
        if a != b:
            follows.setdefault(a, set()).add(b)
    rows = set()
    for a, own in follows.items():
        counts = Counter(c for f in own if a in follows.get(f, ()) for c in follows[f] if c != a and c not in own)
        best = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:n]
        rows |= {(a, place, c, friends) for place, (c, friends) in enumerate(best, 1)}
    return rows


def test_friends_of_a_hub_do_not_get_all_that_it_follows(spark, monkeypatch):
    hub, accounts = 0, range(1, 301)
    edges = [(hub, a) for a in accounts] + [(a, hub) for a in accounts] + [(a, a % 7 + 1) for a in accounts]
    edges += [(a, a + 1) for a in range(1, 300)] + [(a + 1, a) for a in range(1, 300, 3)] + [(5, 5), (1, 0)]
    listed, join = [], G.two_sided_salted_join

    def counted(*args, **kw):
        pairs = join(*args, **kw)
        listed.append(pairs.count())
        return pairs

    monkeypatch.setattr(G, "two_sided_salted_join", counted)
    rows = {tuple(r) for r in G.follow_suggestions(edges_df(spark, edges)).collect()}
    assert rows == _expected(edges)
    assert sum(listed) < 10 * len(edges)  # the hub's friends and what it follows make 90,000 pairs
