import random
import re

import numpy as np
import xxhash

from tradefloor.llm.components import connected_components
from tradefloor.llm.simhash import fingerprint, near_duplicates, near_links


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    for text in (None, "", "  \n", "One", "a b c", "A b\tC d", "ÀB c d e f g a b c d e f g", "x y " * 500):
        assert fingerprint(text) == plain_fingerprint(text)


def test_links_find_every_pair_within_the_threshold(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for x in list(prints):
        for _ in range(6):
            prints.add(x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    prints = sorted(prints)
    rows = [(i, int(np.uint64(p).view(np.int64))) for i, p in enumerate(prints)]
    for bits in (0, 1, 4, 6):
        want = smallest_reachable(range(len(prints)), [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= bits])
        links = [tuple(r) for r in near_links(spark.createDataFrame(rows, "node BIGINT, fingerprint BIGINT"), bits).collect()]
        assert smallest_reachable(range(len(prints)), links) == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, x) for x in range(8, 40)] + [(3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()}
    assert found == {n: 100 for n in range(100, 141)} | {n: 7 for n in range(7, 40)}


def test_odd_documents_share_the_zero_fingerprint(documents):
    long = "word another third fourth fifth " * 4000
    rows = [(1, None), (5, ""), (4, " \n "), (9, long), (3, long), (6, "something else entirely here"), (None, long), (None, "no id and no partner")]
    found = near_duplicates(documents(rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == {1: 1, 5: 1, 4: 1, 9: 3, 3: 3, 6: 6}
    assert near_duplicates(documents([])).collect() == []
