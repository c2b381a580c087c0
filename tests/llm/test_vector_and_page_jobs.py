"""Vector and page jobs against plain versions, on rows made up for the tests."""

import base64
import hashlib
import tracemalloc

import numpy as np

from graphloom.llm.components import connected_components
from graphloom.llm.vector_dedup import link_vectors
from graphloom.llm.vector_search import best_products, search_top_k
from graphloom.llm.web_archive import archive_pages

VECTORS = "vec_id bigint, embedding array<float>, label int, pair int"


def _vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.12).astype(np.float32).tolist(), i % 2, 0) for i in range(300)]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, rows[0][1], rows[0][1]]
    return rows + [(300 + i, v, 0, 0) for i, v in enumerate(odd)] + [(400, rows[0][1], None, 0)]


def test_links_and_search(spark):
    rows = _vectors()
    table = spark.createDataFrame(rows, VECTORS)
    usable = {i: np.array(v, float) for i, v, _, _ in rows if v and None not in v and np.isfinite(v).all()}
    label = {i: x for i, _, x, _ in rows}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    links = {i: [j for j, w in usable.items() if i != j and i in usable and v_any(usable[i]) and v_any(w)
                 and label[i] == label[j] is not None and cosine(usable[i], w) >= 0.98] for i in label}
    group = {i: i for i in label}
    for _ in range(20):
        for i in label:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(table).collect()}
    assert got == {i: (len(links[i]), group[i], group[i] == i) for i in label}

    whole = {i: np.floor(1024 * v) for i, v in usable.items()}
    want = []
    for q in (0, 100, 200, 300, 400):
        if q in whole:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    found = search_top_k(table, table.where("vec_id % 100 = 0"))
    assert sorted(map(tuple, found.collect())) == want


def test_search_holds_few_products_at_a_time():
    rng = np.random.default_rng(6)
    # Evenly spread, so no ball has smaller ones inside; whole numbers tie often.
    points, ids = rng.integers(-3, 4, (6000, 24)).astype(float), rng.permutation(6000)
    tracemalloc.start()
    row, found, score = best_products(points[:3000], ids[:3000], points, ids, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3000 * 6000 * 8
    for q in range(0, 3000, 97):
        product = points @ points[q]
        best = [i for i in np.lexsort((ids, -product)) if i != q][:5]
        assert list(found[row == q]) == list(ids[best]) and list(score[row == q]) == list(product[best])


def v_any(v):
    return bool(np.any(v))


def test_empty_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert link_vectors(none).count() == 0 and search_top_k(none, none).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80)], "a bigint, b bigint")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {80: 80, 90: 80}


def test_pages_round_trip(spark):
    pages = [(3, "http://B.example.com/x?q", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "no url", None), (4, "http://a.b/\r\n", ""),
             (5, "http://B.example.com/x?q", "long " * 5000)]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id bigint, url string, html string, digest string")
    first = {h: min(i for i, _, g in pages if (g or "") == h) for h in {p[2] or "" for p in pages}}
    want = []
    for i, _, html in pages:
        data, one = (html or "").encode(), first[html or ""]
        want.append((i, data.decode() if i == one else None, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if i == one else "revisit", None if i == one else one))
    got = archive_pages(table, payloads=True).collect()
    assert sorted((r.page_id, None if r.payload is None else bytes(r.payload).decode(), r.payload_bytes, r.payload_digest,
                   r.record_type, r.refers_to) for r in got) == sorted(want)
    assert archive_pages(table.where("page_id = 0")).count() == 0
