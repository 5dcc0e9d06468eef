"""Vector codes against the same rules worked out with Python's integers."""

import hashlib
import math
import random

import numpy as np

from wordloom.llm.vector_codes import embedding_codes, encode_vectors, exact_products, train_codebooks


def brute_force(rows, entries=256, rounds=4):
    kept = [
        (i, [math.floor(1024 * x) for x in v], label)
        for i, v, label in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // 4
    cut = lambda v, p: v[p * width : (p + 1) * width]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(4)]

    def nearest(v, p):
        return min((apart(cut(v, p), e), n) for n, e in enumerate(books[p]))

    for _ in range(rounds):
        chosen = [[[] for _ in book] for book in books]
        for _, v, _ in kept:
            for p in range(4):
                chosen[p][nearest(v, p)[1]].append(cut(v, p))
        for p in range(4):
            for n, members in enumerate(chosen[p]):
                if members:
                    books[p][n] = [sum(xs) // len(members) for xs in zip(*members)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    coded = {i: ([nearest(v, p) for p in range(4)], label) for i, v, label in kept}
    errors = {i: sum(d for d, _ in found) for i, (found, _) in coded.items()}
    by_label = {}
    for i, (_, label) in coded.items():
        by_label[label] = by_label.get(label, 0) + errors[i]
    return {
        i: ("".join(f"{n:02x}" for _, n in found), errors[i], by_label[label], digest) for i, (found, label) in coded.items()
    }


def test_codes_match_python_integers(spark, scratch):
    rng = random.Random(5)
    centers = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(20)]
    # Coarse components make ties and equal vectors.
    rows = [(i, [round(x + rng.gauss(0, 0.05), 2) for x in rng.choice(centers)], rng.choice([None, 1, 2])) for i in range(900)]
    rows[3] = (3, None, 1)
    rows[4] = (4, [None] + [0.0] * 7, 1)
    rows[5] = (5, [math.inf] + [0.0] * 7, None)
    rows[6] = (6, [math.nan] + [0.0] * 7, 2)
    rows[7] = (7, [40_000.5, -40_000.25] + [0.0] * 6, 2)
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, code int")
    table.repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    got = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in embedding_codes(spark, scratch).collect()}
    assert got == brute_force(rows)


def test_products_are_exact_beyond_doubles():
    rng = np.random.default_rng(1)
    for top in (10, 2**20, 2**27):
        a, b = rng.integers(-top, top, (40, 16)), rng.integers(-top, top, (30, 16))
        assert exact_products(a, b).tolist() == (a.astype(object) @ b.T.astype(object)).tolist()


def test_few_odd_and_no_vectors(spark):
    schema = "vec_id long, vector array<float>, label string"
    rows = [(1, [1.0, 2.0, 3.0, 4.0, 5.0], "a"), (1, [1.0, 2.0, 3.0, 4.0, 5.0], "a"), (None, [0.0] * 5, None)]
    rows += [(2, [], "a"), (3, [1.0], "a"), (4, [1e30] * 5, "a")]
    vectors = spark.createDataFrame(rows, schema)
    books = train_codebooks(vectors)
    assert [b.shape for b in books] == [(3, 2), (3, 1), (3, 1), (3, 1)]
    got = sorted((r.vec_id or 0, r.codes, r.error) for r in encode_vectors(vectors, books).collect())
    assert got == [(0, [2] * 4, 0), (1, [0] * 4, 0), (1, [0] * 4, 0)]
    none = vectors.limit(0)
    assert encode_vectors(none, train_codebooks(none)).count() == 0
