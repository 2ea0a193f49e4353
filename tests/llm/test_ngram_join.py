"""The similarity join against a comparison of all pairs, on made-up texts."""

import itertools
import random

import pytest

from tidemark.llm import linking, ngram_join

WORDS = [f"w{k}" for k in range(400)]


def changed(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


def texts():
    rng = random.Random(11)
    passage = rng.choices(WORDS, k=60)
    found = [None, "", " \n ", "one", "ONE", "one two", *["same text of some words that many have"] * 5]
    for length in (5, 8, 14, 30, 70, 200, 520, 1100):
        base = rng.choices(WORDS, k=length)
        found += [" ".join(changed(rng, base, rng.randint(0, max(1, length // 25)))) for _ in range(12)]
        found.append(" ".join(base + rng.choices(WORDS, k=max(1, length // 8))))
    found += [" ".join(passage + rng.choices(WORDS, k=rng.randint(0, 30))) for _ in range(40)]
    found.append(" ".join(rng.choices(WORDS, k=30_000)))
    found.append(found[-1] + " tail")
    return found


def all_pairs(texts, percent, size):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    return {k: (len(s), label[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize("frequent", [1.0, 0.02])  # without and with combinations
def test_join_equals_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngram_join, "CANDIDATES", 6)  # large groups are dealt into blocks
    monkeypatch.setattr(ngram_join, "SHINGLES", 500)
    rows = texts()
    documents = spark.createDataFrame([(k, text, "clashes") for k, text in enumerate(rows)], "doc_id bigint, text string, level string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(documents, frequent=frequent).collect()}
    assert found == all_pairs(rows, 85, 4)


def test_empty_table(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_large_groups_lose_no_link(spark):
    # numbers are similar when they differ by one, so a group of them is a chain with few links
    numbers = random.Random(3).sample(range(1000), 300)
    members = spark.createDataFrame([(1, n, 1) for n in numbers], "group int, doc_id bigint, weight int")

    def prepared(table):
        values = table.column("value").to_numpy()
        return lambda a, b: abs(values[a] - values[b]) == 1

    payload = members.selectExpr("doc_id", "doc_id as value")
    links = linking.link_groups(members, payload, prepared, 16).collect()
    assert all(abs(r.a - r.b) == 1 for r in links)
    found = linking.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    start = {n: next(m for m in range(n, -1, -1) if m - 1 not in numbers) for n in numbers}
    assert {r.node: r.component for r in found} == {n: start[n] for n in numbers if n - 1 in numbers or n + 1 in numbers}


def test_groups_with_the_same_rows_find_the_same_links(spark):
    def links(groups):
        members = spark.createDataFrame([(g, n) for g in range(groups) for n in range(100)], "group int, doc_id bigint")
        payload = spark.createDataFrame([(n,) for n in range(100)], "doc_id bigint")
        found = linking.link_groups(members, payload, lambda table: lambda a, b: a != b, 16)
        return {(r.a, r.b) for r in found.collect()}

    assert links(6) == links(1)
