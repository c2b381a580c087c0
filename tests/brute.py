"""Plain-Python versions of the algorithms, for comparison on small inputs."""

from __future__ import annotations

import math
from collections import defaultdict, deque

from graphloom.functions.parsing import UNREACHABLE


def bfs(adj: dict, sources, max_hops=None) -> dict:
    """Hop distances from each source: {(source, v): dist}."""
    out = {}
    for s in dict.fromkeys(sources):
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            if max_hops is not None and dist[u] >= max_hops:
                continue
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for v, d in dist.items():
            out[(s, v)] = d
    return out


def resume(adj: dict, bounds: dict) -> dict:
    """min over bounded u of b(u) + hops(u -> v), by Dijkstra with unit weights."""
    import heapq
    best = dict(bounds)
    heap = [(d, v) for v, d in bounds.items()]
    heapq.heapify(heap)
    while heap:
        d, u = heapq.heappop(heap)
        if d > best.get(u, math.inf):
            continue
        for v in adj.get(u, ()):
            if d + 1 < best.get(v, math.inf):
                best[v] = d + 1
                heapq.heappush(heap, (d + 1, v))
    return best


def pagerank(edges, rounds, damping=1.0):
    verts = sorted({x for e in edges for x in e})
    n = len(verts)
    out = defaultdict(int)
    for s, _ in edges:
        out[s] += 1
    r = {v: 1.0 / n for v in verts}
    for _ in range(rounds):
        inc = defaultdict(float)
        for s, t in edges:
            inc[t] += r[s] / out[s]
        dm = sum(r[v] for v in verts if out[v] == 0)
        r = {v: (1 - damping) / n + damping * (inc[v] + dm / n) for v in verts}
    return r


def kmeans(points, k, tol=7, max_iter=11, init=None):
    """The one-dimensional fit with band-midpoint seeds and split repair."""
    pts = [float(p) for p in points]
    if init is None:
        m = max(pts)
        cents = [(i + 0.5) * m / k for i in range(k)]
        current = None
    else:
        best = {}
        for c, e in init:
            best[c] = max(e, best.get(c, e))
        current = sorted(best.items())
        cents = [c for c, _ in current]
    scores = []
    for _ in range(max_iter):
        if current is not None and 1 < len(current) < k:
            cs = sorted(current)
            vals = [c for c, _ in cs]
            j = max(range(len(cs)), key=lambda i: (cs[i][1], cs[i][0]))
            c = vals[j]
            left = vals[j - 1] if j > 0 else c
            right = vals[j + 1] if j + 1 < len(vals) else c
            cents = sorted(set(vals[:j] + [(left + c) / 2, (c + right) / 2] + vals[j + 1:]))
        elif current is not None:
            cents = [c for c, _ in sorted(current)]
        cents = sorted(set(cents))
        groups = defaultdict(list)
        for x in pts:
            i = min(range(len(cents)), key=lambda i: (abs(x - cents[i]), i))
            groups[i].append(x)
        clusters = []
        for i, xs in groups.items():
            mean = sum(xs) / len(xs)
            mse = sum((x - cents[i]) ** 2 for x in xs) / len(xs)
            clusters.append((mean, mse, len(xs)))
        clusters.sort()
        s = sum(math.floor(c[1]) for c in clusters)
        current = [(c[0], c[1]) for c in clusters]
        stop = bool(scores) and abs(s - scores[-1]) <= tol
        scores.append(s)
        if stop:
            break
    return clusters


def state_line(v, neighbors, dist):
    d = UNREACHABLE if dist is None else dist
    return f"{v}:{','.join(str(n) for n in sorted(neighbors))}:{d}"
