import math
import random
from collections import Counter

import numpy as np
import pytest

from tributary.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, code int"


def brute_force(rows):
    """Codes, errors and codebooks by plain loops over all entries."""
    rows = sorted((i, [math.floor(1024 * x) for x in vector], label) for i, vector, label in rows)
    width = len(rows[0][1]) // 4
    part = lambda numbers, p: numbers[p * width:(p + 1) * width]
    books = [[part(numbers, p) for _, numbers, _ in rows[:256]] for p in range(4)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assigned():
        return [[min((distance(part(numbers, p), entry), e) for e, entry in enumerate(books[p])) for p in range(4)] for _, numbers, _ in rows]

    for _ in range(4):
        found = assigned()
        for p in range(4):
            for e in range(len(books[p])):
                own = [part(numbers, p) for (_, numbers, _), best in zip(rows, found) if best[p][1] == e]
                if own:
                    books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    found = assigned()
    errors, by_label = [sum(d for d, _ in best) for best in found], Counter()
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += error
    return books, sorted(
        (i, "".join(f"{e:02x}" for _, e in best), error, by_label[label]) for (i, _, label), best, error in zip(rows, found, errors)
    )


@pytest.mark.parametrize("spread", [0.001, 0.1, 3000.0])
def test_codes_match_brute_force(spark, spread):
    # Few distinct values give ties, repeated entries and unused ones; large ones need whole-number products.
    rnd = random.Random(41)
    centres = [[rnd.gauss(0, spread) for _ in range(8)] for _ in range(40)]
    rows = [(i, [float(np.float32(x + rnd.gauss(0, spread / 9))) for x in rnd.choice(centres)], rnd.choice([1, 2, None])) for i in range(700)]
    rows += [(700 + i, rows[3][1], 7) for i in range(300)] + [rows[5]]
    odd = [(2000, None, 1), (2001, [1.0] * 7 + [None], 1), (2002, [float("nan")] * 8, 1), (2003, [float("-inf")] * 8, 1), (2004, [], 1)]
    made = spark.createDataFrame([(*row, "x", 1) for row in [*rows, *odd]], SCHEMA).repartition(5)
    coded, codebooks = vector_codes.compressed_vectors(made)
    books, expected = brute_force(rows)
    assert codebooks.tolist() == books
    assert sorted(map(tuple, coded.collect())) == expected


def test_rare_and_frequent_labels_sum_alike(spark, monkeypatch):
    rows = [(i, [float(i % 7), 0.0, 1.0, i / 9], i % 50 if i % 2 else None, "x", 1) for i in range(400)]
    made = spark.createDataFrame(rows, SCHEMA)
    expected = sorted(map(tuple, vector_codes.compressed_vectors(made)[0].collect()))
    monkeypatch.setattr(vector_codes, "FREQUENT_LABELS", 3)
    assert sorted(map(tuple, vector_codes.compressed_vectors(made)[0].collect())) == expected
    assert len(expected) == 400


def test_codes_stand_for_similar_vectors(spark):
    rnd = random.Random(42)
    rows = [(i, [rnd.choice([-1.0, 0.5, 2.0])] * 4, 1, "x", 1) for i in range(300)]
    coded, codebooks = vector_codes.compressed_vectors(spark.createDataFrame(rows, SCHEMA))
    found = {row.id: row.vector for row in vector_codes.restored_vectors(coded, codebooks).collect()}
    assert all(abs(a - b) < 0.001 for i, vector, *_ in rows for a, b in zip(vector, found[i]))


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(None, [1.0, 2.0, 3.0, 4.0], None, "x", 1)], SCHEMA)
    assert [tuple(row) for row in vector_codes.compressed_vectors(one)[0].collect()] == [(None, "00000000", 0, 0)]
    assert vector_codes.compressed_vectors(one.limit(0))[0].collect() == []
