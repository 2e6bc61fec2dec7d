"""I-Match fingerprints against a plain Python version, on made-up texts."""

import random
from collections import Counter

from xxhash import xxh64_intdigest

from agora.llm import imatch


def chained(values, seed=42):
    """xxhash64 over several numbers: each hash is the seed of the next."""
    for value, size in values:
        seed = xxh64_intdigest(value.to_bytes(size, "little", signed=True), seed)
    return seed


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def plain_fingerprints(texts):
    terms = [{signed(xxh64_intdigest(w.encode(), 42)) for w in (t or "").lower().split()} for t in texts]
    counts = Counter(t for own in terms for t in own)
    low = (1 << imatch.LEXICON_BITS) - 1
    band = {t & low for t, n in counts.items() if imatch.LEAST_SHARE <= n / len(texts) <= imatch.MOST_SHARE}
    for own in terms:
        used = {t for t in own if t & low in band} or own
        hashes = []
        for turn, (subsets, taken) in enumerate(imatch.DIVISIONS):
            placed = sorted(signed(chained([(t, 8), (turn, 4)])) for t in used)
            for k in range(taken):
                inside = [(p, 8) for p in placed if (p + (1 << 63)) * subsets >> 64 == k]
                hashes.append(signed(chained(inside)))
        yield hashes


def test_equals_plain_version(spark):
    rng = random.Random(5)
    own = [f"w{k}" for k in range(3000)]
    texts = [" ".join(rng.sample(own, rng.randrange(1, 200))) for _ in range(200)]
    texts += [None, "", texts[0], "common " * 3, " ".join(own) + " W1 w1"]
    # The column "place" stands for columns of any name that a table may have besides.
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, place string")
    made = imatch.fingerprints(rows, imatch.lexicon(rows), {"text": "own"})
    assert made.columns == ["doc_id", "text", "place", "own"]
    got = {r["doc_id"]: r["own"] for r in made.collect()}
    want = list(plain_fingerprints(texts))
    assert [got[k] for k in range(len(texts))] == want
    assert set(want[200]) == {imatch.NO_TERMS}
