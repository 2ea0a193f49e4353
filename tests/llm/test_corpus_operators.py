"""Corpus preparation operators against brute force, on small made-up texts with odd rows among them."""

import random

import numpy as np
import pytest

from tidemark.llm import byte_bpe, byte_repeats, decontamination, language, licenses, line_repeats, near_duplicates, packing, toxicity, vector_search, word_repeats

DOCUMENTS = "doc_id bigint, text string, lang string, score string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    shared, own = prose(1, 80), [prose(k, 150) for k in range(2, 12)]
    texts = [None, "", " \n\t ", "one", shared, *own]
    texts += [own[0], own[0].replace("a", "a", 1) + " tail", f"{own[1]} {shared} {own[2]}", f"é{shared}ß", "ab " * 200, "\n".join(own[3].split()), own[4][:700] + " changed " + own[4][700:]]
    texts += [prose(99, 3000)]
    rows = [(k, text, "x", "clashes") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS), {k: text or "" for k, text, *_ in rows}


def without(items, length, seen_before):
    """Flags of the items that a repeated window covers."""
    gone = [False] * len(items)
    for start in range(len(items) - length + 1):
        if seen_before(items[start : start + length]):
            gone[start : start + length] = [True] * length
    return gone


def test_word_passages_equal_brute_force(corpus):
    documents, texts = corpus
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in word_repeats.remove_repeated_passages(documents, 20).collect()}
    first = {}
    for doc_id, text in texts.items():
        words = text.encode().split()
        gone = without(words, 20, lambda w, own=doc_id: first.setdefault(tuple(w), own) < own)
        assert found[doc_id] == (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode())


def test_repeated_bytes_equal_brute_force(corpus):
    documents, texts = corpus
    found = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in byte_repeats.remove_repeated_strings(documents).collect()}
    seen = set()
    for doc_id, text in texts.items():
        data = text.encode()
        gone = without(data, 100, lambda w: w in seen or seen.add(w))
        assert found[doc_id] == (len(data), sum(gone), bytes(b for b, g in zip(data, gone, strict=True) if not g))


def test_maximal_repeats_have_all_occurrences():
    text = b"xabcabcabcyabcz"
    data = np.frombuffer(text, np.uint8)
    suffixes = np.arange(len(data))
    order, prefix = byte_repeats.suffix_array(data, suffixes, np.full(len(data), len(data)), 3)
    before = np.where(suffixes[order] > 0, data[order - 1].astype(int), -1)
    found = {(text[order[a] : order[a] + n], tuple(sorted(order[a:b].tolist()))) for n, a, b in byte_repeats.maximal_repeats(prefix, before)}
    assert found == {(b"abc", (1, 4, 7, 11)), (b"abcabc", (1, 4))}


def test_near_duplicates_equal_brute_force(corpus):
    documents, texts = corpus
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(documents, 85, 3).collect()}
    sets, label = {}, {}
    for doc_id, text in texts.items():
        words = text.lower().split()
        sets[doc_id] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
        label[doc_id] = doc_id
        for other in range(doc_id):
            both = len(sets[doc_id] & sets[other])
            if both and 100 * both >= 85 * len(sets[doc_id] | sets[other]):
                old, new = sorted((label[doc_id], label[other]))[::-1]
                label = {k: new if v == old else v for k, v in label.items()}
    assert found == {k: (len(sets[k]), label[k]) for k in texts}


def test_repeated_lines_go_and_single_ones_stay(spark):
    run = [f"line {k}" for k in range(6)]
    rows = [(1, "\n".join(["a", *run, "b"])), (2, "\n".join(["c", *run, "", "d", "a"])), (3, None), (4, ""), (5, "a\nb")]
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_repeats.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("c\n\nd\na", 6), 3: (None, 0), 4: ("", 0), 5: ("a\nb", 0)}


def test_repeated_runs_of_few_long_lines_equal_brute_force(spark):
    rng = random.Random(5)
    pool = [prose(k, size) for k, size in enumerate([60, 55, 30, 30, 20, 8, 5, 1, 1, 1])]
    texts = {k: [rng.choice(pool) if rng.random() < 0.7 else prose(1000 * k + j, 12) for j in range(rng.randint(1, 9))] for k in range(1, 60)}
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_repeats.remove_repeated_lines(spark.createDataFrame([(k, "\n".join(v)) for k, v in texts.items()], "doc_id bigint, text string")).collect()}
    seen = set()
    for doc_id, lines in texts.items():
        gone = [False] * len(lines)
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if len(run) >= 3 or len(" ".join(run).split()) >= 50:
                    if run in seen:
                        gone[start:end] = [True] * len(run)
                    seen.add(run)
        assert found[doc_id] == ("\n".join(x for x, g in zip(lines, gone, strict=True) if not g), sum(gone))


def test_packing_keeps_every_piece_without_gaps(corpus):
    documents, texts = corpus
    rows = packing.packed_pieces(documents, capacity=64, with_ids=True).toPandas().sort_values(["sequence_id", "offset"])
    for _, sequence in rows.groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]] and sequence["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= 1 + -(-rows["length"].sum() // 64)
    vocabulary = {number: token for token, number in byte_bpe.read_vocabulary().items()}
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = [i for piece in pieces["ids"] for i in piece]
        assert ids[-1] == 0 and b"".join(vocabulary[i] for i in ids[:-1]).decode() == texts[doc_id]


def test_benchmark_items_are_found_with_other_numbers_and_names(spark):
    item = "yesterday Anna bought 12 apples for 30 cents and later Anna sold 5 of them to her old friend"
    rows = [(1, f"so {item} again"), (2, f"so {item.replace('Anna', 'Berta').replace('12', '17')} again"), (3, f"so {item.replace('Anna', 'Berta', 1)} again"), (4, None), (5, "apples and pears")]
    leaks = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.where("consistency = 1").collect()} == {(1, 7), (2, 7)}


def test_benchmark_items_are_found_at_each_place_of_their_own(spark):
    # invented questions
    repeated = "Tom has 3 apples and Ann has 4 apples and Bob has 5 apples"
    question = "at the market old Tom bought 3 apples and then 5 more pears before his friend gave Tom another 2 plums"
    other = question.replace("Tom", "Ann").replace("3", "7")
    documents = [(1, repeated), (2, f"{other}\n{question.replace('Tom', 'Bob')}"), (3, f"{question[:52]} {prose(1, 900)} {question[52:]}"), (4, prose(2, 50))]
    leaks = decontamination.find_leaks(spark.createDataFrame(documents, "doc_id bigint, text string"), spark.createDataFrame([(1, repeated), (2, question)], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.where("consistency = 1").collect()} == {(1, 1), (2, 2)}


def test_benchmark_items_are_found_with_other_first_names_and_long_numbers(spark):
    # invented questions
    question = "Tom has 3 apples. Tom buys 5 more apples at the shop. How many apples does Tom have now?"
    price = "the old farm sold 1,200 eggs in the first week and then 3.5 tons of corn"
    documents = [(1, question.replace("Tom", "Ann")), (2, f"{question}\n{question.replace('Tom', 'Bob')}"), (3, price.replace("1,200", "900").replace("3.5", "4")), (4, prose(2, 50))]
    leaks = decontamination.find_leaks(spark.createDataFrame(documents, "doc_id bigint, text string"), spark.createDataFrame([(1, question), (2, price)], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.where("consistency = 1").collect()} == {(1, 1), (2, 1), (3, 2)}


def test_search_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (300, 12))
    vectors[50:90] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None)]
    found = vector_search.top_matches(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>"), "vec_id % 20 = 0", 7).collect()
    for query in range(0, 300, 20):
        best = sorted(((-int(vectors[query] @ v), k) for k, v in enumerate(vectors) if k != query))[:7]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best


def test_languages_and_texts_without_letters(spark):
    rows = [(k, prose(k, 30).translate(str.maketrans("abcdefgh", "qrstuvwx")) if k % 2 else prose(k, 30), "ab"[k % 2], "s") for k in range(60)]
    documents = spark.createDataFrame([*rows, (100, None, "a", ""), (101, "12 - 3", None, "")], DOCUMENTS)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(documents, language.train(documents.where("doc_id < 40"))).collect()}
    assert all(found[k][0] == "ab"[k % 2] for k in range(60)) and found[100] == found[101] == ("und", 0.0)


def test_toxic_words_are_found_in_disguise(spark):
    # invented texts; the insults are made up for the test
    rows = [(prose(k, 40) + (" you moron and idiot" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(200)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    odd = [(1, "what an 1d10t", ""), (2, "a good day", ""), (3, None, ""), (4, "mоrоn!", "")]
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(odd, "doc_id bigint, text string, score string"), model).collect()}
    assert min(found[1], found[4]) > 0.7 > 0.3 > max(found[2], found[3])


def test_rare_insults_count_and_words_of_copied_texts_do_not(spark):
    # invented texts; the insults are made up for the test
    rng = random.Random(8)
    insults = ["".join(rng.choice("qrstuvwxyz") for _ in range(8)) for _ in range(60)]
    rows = [(f"{prose(k, 12)} {insults[k % 60]}", 1) for k in range(1320)] + [(prose(k, 12), 0) for k in range(2000, 4600)]
    rows += [(f"{prose(1, 60)} wuzzytail {prose(k, 1)}{k}", 1) for k in range(5000, 5060)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    found = {word for word in [*insults, "wuzzytail"] if any(f"{word}".startswith(term) for term in model.lexicon)}
    assert found == set(map(toxicity.fold, insults))


def test_licence_notices(spark):
    rows = [(k, prose(k, 30) + "\n" + prose(k + 100, 12)) for k in range(50)] + [(60, "Released under the MIT License.\nabc"), (61, "Licensed under the Apache License, Version 2.0."), (62, None), (63, "")]
    found = {(r.doc_id, r.paragraph): r.family for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {(60, 0): "mit", (61, 0): "apache"}


def test_licence_notices_in_long_paragraphs(spark):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
    )
    notices = [grant, f"{prose(1, 12)}. Released under the MIT License. {prose(2, 12)}"]
    rows = [(k, prose(k, 30) + "\n" + prose(k + 100, 12)) for k in range(50)] + [(60 + k, text) for k, text in enumerate(notices)]
    found = {r.doc_id: r.family for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {60: "mit", 61: "mit"}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    for operator in (word_repeats.remove_repeated_passages, byte_repeats.remove_repeated_strings, near_duplicates.near_duplicates, line_repeats.remove_repeated_lines, packing.packed_pieces):
        assert operator(empty).count() == 0
