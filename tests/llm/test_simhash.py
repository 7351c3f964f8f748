"""SimHash groups against plain loops over all pairs."""

import random
import re

import numpy as np
import xxhash

from rowkeeper.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    """The smallest index that each index reaches by links."""
    root = list(range(len(nodes)))
    for i in range(len(nodes)):
        for j in range(i):
            if linked(nodes[i], nodes[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def near(a, b):
    return (a ^ b).bit_count() <= 3


def chains(rng, starts, steps):
    """Fingerprints in chains: each differs from the one before in one to five bits."""
    out = []
    for _ in range(starts):
        x = rng.getrandbits(64)
        for _ in range(steps):
            out.append(x)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                x ^= 1 << bit
    return out


def test_forest_connects_what_all_pairs_connect():
    rng = random.Random(5)
    for size in (1, 2, 63, 64, 65, 130, 300):
        prints = chains(rng, -(-size // 10), 10)[:size]
        bucket = sorted(rng.randrange(3) for _ in prints)
        root = simhash.forest(np.array(prints, np.uint64), np.array(bucket))
        want = plain_components(list(zip(prints, bucket)), lambda a, b: a[1] == b[1] and near(a[0], b[0]))
        assert root.tolist() == want


def components_of(links, prints):
    return plain_components(prints, lambda a, b: (a, b) in links or (b, a) in links)


def test_links_over_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 16)  # so that buckets are split several times
    rng = random.Random(6)
    prints = list(dict.fromkeys(chains(rng, 20, 12) + [7 ^ (1 << b) for b in range(30)] + [0, 2**64 - 1]))
    table = spark.createDataFrame([(simhash._signed(p),) for p in prints], "print long")
    links = {(r["a"] % 2**64, r["b"] % 2**64) for r in simhash.near_links(table).collect()}
    assert components_of(links, prints) == plain_components(prints, near)


def test_groups_of_texts(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 7)))
    texts = [None, "", " \n", "One", "one", "ONE two", "É é", "a b c", "A\tb\x0bc", "a b c d"]
    for _ in range(12):  # made-up texts with copies that differ in a word or two
        words = [word() for _ in range(rng.choice((5, 60, 400)))]
        for _ in range(6):
            texts.append(rng.choice((" ", "\n", "  ")).join(words))
            words[rng.randrange(len(words))] = word()
    texts.append(" ".join(word() for _ in range(70_000)))
    rows = [(i + 10, t, "x") for i, t in enumerate(texts)] + [(10, None, "x"), (None, "a b c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(5)
    got = {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.simhash_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    roots = plain_components(prints, near)
    want = {(i + 10, f"{p:016x}", r + 10) for i, (p, r) in enumerate(zip(prints, roots))}
    want.add((None, f"{plain_fingerprint('a b c'):016x}", roots[texts.index("a b c")] + 10))
    assert got == want
    assert len(set(roots)) < len(texts) - 15


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
