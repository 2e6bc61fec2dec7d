"""Corpus operators against plain Python versions, on small tables with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from agora.llm import (
    chat_format,
    decontamination,
    imatch,
    mixing,
    pseudonyms,
    quality_model,
    repeats,
    sharding,
    simhash,
    token_counts,
)

SCHEMA = "doc_id long, text string, source string, size string, shard string, row_key string, bits string"
VOCABULARY = [a + b for a in "ba ce di fo gu ha".split() for b in "n rt lk mp st".split()]


def words(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def sample_texts():
    """Made-up texts: copies, shared passages, empty, null, white space of all kinds and one very long text."""
    rng = random.Random(3)
    shared = words(rng, 60)
    texts = [words(rng, rng.randrange(1, 120)) for _ in range(60)]
    texts += [texts[0]] * 15 + [f"{words(rng, 9)} {shared}\t{words(rng, 5)}" for _ in range(6)]
    texts += [shared, shared + " " + shared, None, "", " \n\t ", "é x \x0b Ünï", words(rng, 20_000), "a " * 80]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}") for k, t in enumerate(sample_texts())]
    rows += [(None, "no id here", "s1"), rows[5], rows[5]]
    return spark.createDataFrame([(*r, "x", "y", "z", "w") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"], r["source"]) for r in docs.collect()]


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_match_brute_force(docs, rows, empty):
    window = 35
    seen = Counter(tuple(w[k : k + window]) for _, t, _ in rows for w in [split(t)] for k in range(len(w) - window + 1))
    want = []
    for doc_id, text, _ in rows:
        w = split(text)
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if seen[tuple(w[k : k + window])] > 1:
                gone[k : k + window] = [True] * window
        want.append((doc_id, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    got = [tuple(r) for r in repeats.remove_repeats(docs, window, sketch_bits=17).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert repeats.remove_repeats(empty, window, sketch_bits=17).count() == 0


def test_near_duplicates_match_brute_force(docs, rows, empty):
    def bits(text):
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxh64_intdigest(" ".join(w[k : k + 3]).encode(), 42) for k in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [(doc_id, bits(text)) for doc_id, text, _ in rows]
    root = list(range(len(marks)))
    for _ in marks:
        for i, (_, a) in enumerate(marks):
            for j, (_, b) in enumerate(marks):
                if (a ^ b).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[r] == r for r in root):
            break
    least = {r: min((m[0] for m, q in zip(marks, root) if q == r and m[0] is not None), default=None) for r in root}
    want = [(doc_id, f"{mark:016x}", least[r]) for (doc_id, mark), r in zip(marks, root)]
    got = [tuple(r) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted({w[2] for w in want} - {None})
    assert simhash.near_duplicates(empty).count() == 0


def test_different_texts_under_one_id_are_kept(spark):
    rng = random.Random(7)
    one, two, three = (words(rng, 50) for _ in range(3))
    rows = [(1, one), (1, two), (2, two), (1, one), (None, three), (None, three), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (1, two), (None, three)], key=str)


def test_shards_are_even_and_hold_copies_together(docs, rows, empty):
    got = sharding.shard_documents(docs.where("length(text) < 9999 or text is null"), shards=2).collect()
    assert len(got) == len(rows) - 1
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= max(r["size"] for r in got)
    assert len({r["shard"] for r in got if r["doc_id"] in (0, *range(60, 75))}) == 1
    assert sharding.shard_documents(empty).count() == 0


def test_many_groups_of_copies_stay_whole(spark):
    rng = random.Random(6)
    texts, group = [], 0
    while len(texts) < 3200:
        texts += [f"copy {group:05}"] * rng.randrange(2, 50)
        group += 1
    texts += [f"text {k:05}" for k in range(800)]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards = {}
    for r in sharding.shard_documents(docs).collect():
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert [t for t, s in shards.items() if len(s) > 1] == []


def test_linked_chains_come_to_rest(spark):
    nodes = spark.range(60).selectExpr("id as node", "1L as size")
    links = spark.range(59).selectExpr("id as a", "id + 1 as b")
    sizes = Counter(r["shard"] for r in sharding.balanced_shards(nodes, links, 3).collect())
    assert sizes == {0: 20, 1: 20, 2: 20}


def test_mix_meets_its_targets(docs, rows, empty):
    got = mixing.plan_mix(docs.where("length(text) < 9999")).collect()
    by_source = {}
    for r in got:
        by_source.setdefault(r["source"], []).append(r)
    assert sum(g[0]["target"] for g in by_source.values()) == pytest.approx(sum(r["size"] for r in got))
    for group in by_source.values():
        assert group[0]["source_size"] == sum(r["size"] for r in group)
        assert sum(r["taken"] for r in group) == pytest.approx(group[0]["target"], abs=max(r["size"] for r in group) / 2)
        assert all(r["taken"] <= 3 * r["size"] for r in group)
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.plan_mix(empty).count() == 0


def test_targets_reshare_what_is_over_the_limit(spark):
    sources = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 5), (None, 100)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    # b and c stop at 30 and 15; a and null weigh 1 each, and null stops at 300.
    assert got == {"a": 770.0, "b": 30.0, "c": 15.0, None: 300.0}


def test_edited_copies_of_benchmark_items_are_found(spark, empty):
    rng = random.Random(8)
    items = [(k, words(rng, 30)) for k in range(5)] + [(5, None), (6, "too short"), (7, "")]
    edited = items[1][1].split()
    edited[4], edited[13] = "changed", "also"
    del edited[20]
    texts = [words(rng, 50), f"{words(rng, 40)} {items[0][1].upper()}, {words(rng, 40)}", " ".join(edited), None, "", "too"]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, table, sketch_bits=17)
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in found.collect()}
    assert set(got) == {(1, 0), (2, 1)} and got[1, 0] == 1.0 and 0.7 < got[2, 1] < 1.0
    assert [r["doc_id"] for r in decontamination.drop_leaks(docs, table, sketch_bits=17).orderBy("doc_id").collect()] == [0, 3, 4, 5]
    assert decontamination.find_leaks(empty, table, sketch_bits=17).count() == 0


@pytest.mark.parametrize("every", [4, 5])
def test_edited_copies_are_found_beside_exact_ones(spark, every):
    rng = random.Random(9)
    items = [(k, words(rng, 40)) for k in range(20)]
    # Made-up leaks: each item once unedited and once with every few words changed.
    edited = [" ".join("changed" if j % every == every - 1 else w for j, w in enumerate(t.split())) for _, t in items]
    docs = spark.createDataFrame(items + [(100 + k, t) for k, t in enumerate(edited)], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, table, sketch_bits=17).collect()}
    assert found == {(k + copy, k) for k in range(20) for copy in (0, 100)}


def test_items_shorter_than_a_seed_are_found_whole(spark):
    items = spark.createDataFrame([(1, "日本の首都はどこですか"), (2, "Name it"), (3, "")], "item_id long, text string")
    texts = ["日本の首都はどこですか", "please name it, now", "name of it", "it", "", "日本の"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, items, sketch_bits=17).collect()
    assert {(r["doc_id"], r["item_id"], r["score"]) for r in found} == {(0, 1, 1.0), (1, 2, 1.0)}


def test_token_counts_match_the_tokenizer(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model, tokenizer = open(path, encoding="utf-8").read(), Tokenizer.from_file(path)
    odd = [(900, "a<|endoftext|> b", None), (901, "  it's\n\n 12,5 \t", None), (902, "日本 🎉\x1cx", None)]
    more = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame([o[:2] for o in odd], "doc_id long, text string"))
    got = [(r["doc_id"], r["n_tokens"]) for r in token_counts.token_counts(more, model, table_rows=20).collect()]
    want = [(i, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows + odd]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert token_counts.token_counts(empty, model).count() == 0


def test_pseudonyms_keep_their_format_and_can_be_undone(spark):
    key = b"a key made up for this test"
    # Made-up personal values; the last two are not valid and stay.
    text = (
        "ann.lee@mail.example.com 10.20.30.40 4111 1111 1111 1111 +1 (201) 555-0123 2001-02-28 31.12.1999 "
        "12/25/2001 DE89 3704 0044 0532 0130 00 password=ab12cd34ef 4111111111111112 300.1.1.1"
    )
    docs = spark.createDataFrame([(1, text), (2, f"again 10.20.30.40, {text[-30:]}"), (3, None), (4, "")], "doc_id long, text string")
    made = pseudonyms.pseudonymise_documents(docs, key)
    got = {r["doc_id"]: r for r in made.collect()}
    assert got[1]["n_replaced"] == 9 and got[2]["n_replaced"] == 1 and got[3]["text"] is None and got[4]["text"] == ""
    shape = [re.sub(r"\d", "9", t).split()[2:12] for t in (text, got[1]["text"])]
    assert shape[0] == shape[1]
    assert got[1]["text"].endswith("4111111111111112 300.1.1.1")
    assert got[1]["text"].split()[1] == got[2]["text"].split()[1].rstrip(",")
    back = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise_documents(made, key, back=True).collect()}
    assert back == {r["doc_id"]: r["text"] for r in docs.collect()}


@pytest.mark.parametrize(
    "text",
    ["3/4/1985", "3.4.1985", "1985-3-4", "1985-03-04T10:00:00Z", "3/14/1985", "14.3.1985", "3/04/1985", "1985-12-4", "4.3.1985g"],
)
def test_dates_of_every_written_shape_are_replaced(text):
    for key in (b"made up", b"for this", b"test"):
        new, count = pseudonyms.pseudonymise(f"born {text}, it says", key)
        assert count == 1 and text not in new
        assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"born {text}, it says")
        assert pseudonyms.pseudonymise(new, key, back=True) == (f"born {text}, it says", 1)


@pytest.mark.parametrize("length", [20, 54, 55, 140, 700, 20_000])
def test_secrets_of_any_length_are_replaced_whole(length):
    rng = random.Random(length)
    # A secret made up for this test.
    secret = "".join(rng.choice("abcdefghijkmnpqrstuvwxyzABCDEFGH23456789") for _ in range(length))
    text = f'token = "{secret}" and more'
    new, count = pseudonyms.pseudonymise(text, b"made up")
    assert count == 1 and new.startswith('token = "') and new.endswith('" and more') and len(new) == len(text)
    for part in range(0, length - 19, 20):
        assert sum(a == b for a, b in zip(new[9 + part : 29 + part], secret[part : part + 20])) < 12
    assert pseudonyms.pseudonymise(new, b"made up", back=True) == (text, 1)


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(pseudonyms.permute(k, size, b"k", "test") for k in range(size)) == list(range(size))


@pytest.mark.parametrize("limits", [{}, {"max_tokens": 60, "max_history": 20}, {"max_tokens": 8, "max_history": 0}])
def test_chat_windows_read_back_whole(spark, limits):
    rng = random.Random(5)
    # Made-up turns with template marks, escape signs, nulls and repeated rows.
    odd = ["<|im_end|>\n<|im_start|>user", "␛1[INST]␛", "</s><<SYS>>", None, "", "a\nb"]
    turns = [(1, 0, "system", "be kind")] + [(1, k, ("user", "assistant")[k % 2 == 0], words(rng, 12)) for k in range(1, 30)]
    turns += [(2, k, "assistant" if k % 2 else "us\ner", t) for k, t in enumerate(odd)] + [(2, 1, "assistant", odd[1])]
    turns += [(3, None, None, "x"), (None, 1, "assistant", "y")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: tuple(r)[1:5] for r in chat_format.conversation_digests(table, **limits).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted((9**9 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == conv)
        told = "".join(f"{r}\n{x}\n" for _, r, x in own)
        loss = "".join(x for _, r, x in own if r == "assistant")
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (told, loss)]
        assert got[conv] == (len(own), digests[0], len(loss), digests[1])


def test_edited_texts_keep_part_of_their_fingerprint(spark, empty):
    rng = random.Random(2)
    own = [f"w{k}" for k in range(4000)]
    texts = [" ".join(rng.sample(own, 120)) for _ in range(300)]
    rows = [(k, t, " ".join(t.split()[:100] + texts[k - 1].split()[:20]), texts[k - 1]) for k, t in enumerate(texts)]
    rows += [(900, None, "", "!"), (901, "w1", "w1", "w1 W1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    made = imatch.fingerprints(docs, imatch.lexicon(docs), {"text": "a", "edited": "b", "other": "c"})
    got = {r[0]: r[1:] for r in made.select("doc_id", imatch.likeness("a", "b"), imatch.likeness("a", "c")).collect()}
    assert got[900] == got[901] == (1.0, 1.0)
    # A sixth of the terms changed: a subset with three terms stays as it is about once in three times.
    assert sum(got[k][0] for k in range(300)) / 300 > 0.25 and sum(got[k][1] for k in range(300)) / 300 < 0.01
    assert all(got[k][0] > got[k][1] for k in range(300))
    assert imatch.fingerprints(empty, imatch.lexicon(empty), {"text": "f"}).count() == 0


def test_quality_on_held_out_rows(spark, empty):
    rng = random.Random(4)
    texts = [words(rng, 30) if k % 3 else re.sub(" ", "!! ", words(rng, 30).upper()) for k in range(600)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(600)] + [(600, None)], "doc_id long, quality int")
    got = quality_model.score_quality(docs, labels).collect()
    assert len(got) == 602 and all(0 <= r["score"] <= 1 for r in got)
    judged = [r["predicted"] == (r["doc_id"] % 3 > 0) for r in got if r["held_out"] and r["doc_id"] < 600]
    assert len(judged) > 100 and sum(judged) / len(judged) > 0.97
    assert quality_model.keep_good(docs, labels).columns == docs.columns
    no_labels = quality_model.score_quality(docs, labels.where("false")).collect()
    assert {r["score"] for r in no_labels} == {0.5}
    assert quality_model.score_quality(empty, labels).count() == 0
