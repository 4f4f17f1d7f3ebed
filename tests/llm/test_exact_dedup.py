import random
from hashlib import sha256

from rentlens.llm.exact_dedup import CHUNK, MODULI, combine, exact_duplicates, fingerprint


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    found = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        found += [(i, keep, len(ids), i == keep) for i in ids]
    return sorted(found, key=str)


def test_fingerprints_of_parts_combine():
    data = random.Random(1).randbytes(3 * CHUNK + 17)
    for modulus in MODULI:
        value = 0
        for byte in data[:999]:
            value = (value * 1000003 + byte) % modulus
        assert fingerprint(data[:999], modulus) == value
        for cut in (0, 1, CHUNK, CHUNK + 5, len(data)):
            parts = fingerprint(data[:cut], modulus), fingerprint(data[cut:], modulus)
            assert combine(*parts, len(data) - cut, modulus) == fingerprint(data, modulus)


def test_groups_match_a_dictionary_even_when_fingerprints_collide(spark):
    rng = random.Random(2)
    texts = [None, "", "É", "é", "A b", "a B", "a b ", "x" * (2 << 20), "X" * (2 << 20), "x" * (2 << 20) + "y"]
    rows = [(i, rng.choice(texts + ["Copy of a hot text"] * 10 + [f"t{rng.randint(0, 50)}"])) for i in range(400)]
    rows += [(3, rows[3][1]), (None, "a b"), (None, "alone")]
    docs = spark.createDataFrame([(*r, 7, False) for r in rows], "doc_id long, text string, keep_id int, kept boolean")
    for moduli in (MODULI, (2, 3)):
        found = exact_duplicates(docs, moduli=moduli)
        assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        assert sorted(map(tuple, found.drop("text_sha256").collect()), key=str) == expected(rows)
    names = {r.text_sha256 for r in found.collect()}
    assert names == {sha256((text or "").encode().lower()).hexdigest() for _, text in rows}


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
