"""Every stage of the corpus pipeline on small made-up documents, odd ones among them."""

import random

import corpus_pipeline as pipeline
import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars int, score double, lang_pred string, lines_removed int, _runs string"
STAGES = dict(pipeline.STAGES)
SYLLABLES = {"en": ["ba", "ke", "lo", "mi"], "de": ["schu", "zen", "gro", "tief"]}


def prose(lang, seed, words=60):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def row(doc_id, text, lang=None):
    return (doc_id, text, lang, None, None if text is None else len(text), 7.5, "own", 42, "clashes")


def run(spark, stage, rows, folder):
    found = STAGES[stage](spark, spark.createDataFrame(rows, COLUMNS), folder)
    return found.columns, {r.doc_id: r for r in found.collect()}


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(1, "the old farm sold 12 eggs to Anna and 7 more to her friend last week")], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_keep_columns_and_clean_documents(spark, folder):
    rows = [row(k, prose("de" if k % 3 == 0 else "en", k), "de" if k % 3 == 0 else "en") for k in range(60)]
    odd = [row(100, None), row(101, ""), row(102, "12 - 3"), row(103, prose("en", 103, 20_000))]
    names = [part.split()[0] for part in COLUMNS.split(", ")]
    for stage in ("language", "lines", "near_duplicates", "benchmark"):
        columns, found = run(spark, stage, rows + odd, folder)
        assert columns == names and set(range(60)) | {103} <= set(found)
        assert all((r.score, r.lang_pred, r.lines_removed, r._runs) == (7.5, "own", 42, "clashes") for r in found.values())
        assert found[5].text == rows[5][1]
        assert run(spark, stage, [], folder) == (names, {})
    assert run(spark, "packing", [], folder)[1] == {}


def test_stages_take_effect(spark, folder):
    passage = "\n".join(prose("en", k, 30) for k in range(4))
    rows = [row(1, passage + "\nfirst own line", "en"), row(2, "second own line\n" + passage, "en"), row(3, prose("en", 3), "en"), row(4, prose("en", 3) + " end", "en"), row(5, "so the old farm sold 9 eggs to Berta and 7 more to her friend last week then", "en")]
    _, lines = run(spark, "lines", rows, folder)
    assert lines[1].text == rows[0][1] and lines[2].text == "second own line" and lines[2].n_chars == 15
    assert set(run(spark, "near_duplicates", rows[2:], folder)[1]) == {3, 5}
    assert set(run(spark, "benchmark", rows, folder)[1]) == {1, 2, 3, 4}


def test_documents_without_any_label_stay(spark, folder):
    _, found = run(spark, "language", [row(1, prose("en", 1)), row(2, "12"), row(3, None)], folder)
    assert set(found) == {1}
