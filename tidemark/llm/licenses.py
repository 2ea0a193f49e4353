"""Licence notices in documents: a trained paragraph classifier and a comparison with templates.

A paragraph is a line of text. Its features are the distinct pairs of neighbouring
words. A logistic regression with a sparsity penalty learns them from pieces of
the templates, against ordinary paragraphs of the corpus and licence-like wording
of no known family. A temperature, chosen on held-out paragraphs, calibrates the
probabilities. A predicted family stands if the paragraph holds enough of one of its
templates, or is itself mostly a piece of one, and is ``unknown`` otherwise.

Training sees a bounded number of paragraphs. Scoring covers all of them with
built-in functions: the word pairs are joined with the small table of weights.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import prepare, shared_dir

ORDINARY, UNKNOWN = "none", "unknown"
PARAGRAPHS = 4000  # ordinary paragraphs that are learned from, about
WHOLE = 20.0  # a whole notice counts as much as so many pieces or ordinary paragraphs, as a short one has no pieces

# Notices by which licences are usually named in a text.
TEMPLATES = {
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "cc-by": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."),
    "reserved": ("All rights reserved.", "Copyright by the authors. All rights reserved."),
    UNKNOWN: (
        "Use of this text is subject to the licence agreed with its owner.",
        "You may copy and share this document under the conditions of its own license.",
        "Licensed under the terms that are stated in the accompanying file.",
        "Distributed under a custom license; contact the publisher for permission.",
        "Distributed under the Boost Software License, Version 1.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "This is free and unencumbered software released into the public domain.",
    ),
}


def word_pairs(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with the pairs of neighbouring words of a text, which stay the same if text is added around them."""
    split = rows.withColumn("_words", F.array_remove(F.split(F.lower(column), r"[^a-z0-9]+"), ""))
    first, following = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 1, F.lit(0))), F.slice("_words", F.lit(2), F.size("_words"))
    return split.withColumn(name, F.zip_with(first, following, lambda a, b: F.concat_ws(" ", a, b))).drop("_words")


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    return word_pairs(spark.createDataFrame(rows, "family string, text string"), "text", "template")


def _lessons(paragraphs: DataFrame, templates: DataFrame) -> DataFrame:
    """Labelled word pairs: all pieces of six words and more of each template, and ordinary paragraphs."""
    words = F.split("text", " ")
    starts = templates.select("family", words.alias("w")).withColumn("start", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("w") - 6))))
    pieces = starts.withColumn("size", F.explode(F.sequence(F.least(F.lit(6), F.size("w") - F.col("start")), F.size("w") - F.col("start"))))
    pieces = pieces.select("family", F.array_join(F.slice("w", F.col("start") + 1, F.col("size")), " ").alias("text"), (F.col("size") == F.size("w")).alias("entire"))
    pairs = templates.where(F.col("family") != UNKNOWN).select(F.explode("template").alias("pair")).distinct()
    known = [r["pair"] for r in pairs.collect()]  # of the templates above
    ordinary = word_pairs(paragraphs.select(F.lit(ORDINARY).alias("family"), F.col("paragraph").alias("text")), "text", "pairs")
    ordinary = ordinary.where(F.size(F.array_intersect("pairs", F.lit(known))) * 2 < F.size("pairs"))  # the others may be notices
    lessons = word_pairs(pieces, "text", "pairs").unionByName(ordinary.withColumn("entire", F.lit(False)))
    return lessons.select("family", "pairs", F.when(F.col("entire"), WHOLE).otherwise(1.0).alias("weight"), (~F.col("entire") & (F.pmod(F.xxhash64("text"), F.lit(5)) == 0)).alias("held_out"))


def train(documents: DataFrame) -> tuple[DataFrame, list[str], list[float]]:
    """Weights of word pairs (``pair``, ``weights``), the families they stand for, and each one's weight without pairs."""
    spark = documents.sparkSession
    templates = _templates(spark)
    total = documents.count()
    part = documents.sample(min(1.0, PARAGRAPHS / max(total, 1)), seed=3)
    lines = part.select(F.try_element_at(F.filter(F.split("text", "\n"), lambda p: p != ""), F.lit(-1)).alias("paragraph")).where("paragraph is not null")
    middle = part.select(F.try_element_at(F.split("text", "\n"), F.lit(2)).alias("paragraph")).where("paragraph != ''")
    lessons = _lessons(lines.union(middle), templates).coalesce(2).checkpoint()
    families = sorted({ORDINARY, *TEMPLATES})
    labelled = lessons.withColumn("label", (F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1).cast("double"))
    if not lessons.where(F.col("family") == ORDINARY).limit(1).count():  # a corpus without text still gets a model
        labelled = labelled.union(spark.createDataFrame([(ORDINARY, [""], 1.0, False, float(families.index(ORDINARY)))], labelled.schema))
    counter = CountVectorizer(inputCol="pairs", outputCol="features", minDF=1.0, vocabSize=20_000).fit(labelled.where(F.col("family") != ORDINARY))
    learned = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.0005, elasticNetParam=0.5, maxIter=40).fit(counter.transform(labelled.where("not held_out")))
    held = learned.transform(counter.transform(labelled.where("held_out"))).select(vector_to_array("rawPrediction").alias("raw"), F.col("label").cast("int").alias("label"))
    scales = held.withColumn("scale", F.explode(F.lit([x / 4 for x in range(1, 17)])))
    loss = F.log(F.aggregate("raw", F.lit(0.0), lambda a, x: a + F.exp(F.col("scale") * (x - F.array_max("raw"))))) - F.col("scale") * (F.col("raw")[F.col("label")] - F.array_max("raw"))
    best = scales.groupBy("scale").agg(F.avg(loss).alias("loss")).orderBy("loss", "scale").first()
    scale = best["scale"] if best else 1.0
    weights = learned.coefficientMatrix.toArray().T * scale
    rows = [(pair, row.tolist()) for pair, row in zip(counter.vocabulary, weights, strict=True)]  # those without weight still count for the similarity
    return spark.createDataFrame(rows, "pair string, weights array<double>"), families, (learned.interceptVector.toArray() * scale).tolist()


def find_licenses(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """Licence notices: ``doc_id``, ``paragraph`` (its line, from 0), ``family``, ``probability`` and ``similarity``.

    ``similarity`` is the share of word pairs that the paragraph and the closest
    template of the predicted family have in common, of the shorter one's; so a
    notice counts in full inside a long paragraph. Below ``least`` the family is
    ``unknown``. Null and empty texts have no paragraph; other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    weights, families, intercepts = train(documents)
    paragraphs = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text")).where("text != ''")
    pairs = word_pairs(paragraphs, "text", "pairs").select("doc_id", "paragraph", F.size("pairs").alias("n_pairs"), F.explode("pairs").alias("pair"))
    sums = [(F.sum(F.col("weights")[k]) + F.lit(b)).alias(f"w{k}") for k, b in enumerate(intercepts)]
    scored = pairs.join(F.broadcast(weights), "pair").groupBy("doc_id", "paragraph", "n_pairs").agg(*sums, F.collect_set("pair").alias("pairs"))
    classes = [F.col(f"w{k}") for k in range(len(families))]
    found = scored.withColumn("top", F.greatest(*classes)).select(
        "doc_id",
        "paragraph",
        "n_pairs",
        "pairs",
        F.coalesce(*[F.when(w == F.col("top"), F.lit(family)) for w, family in zip(classes, families, strict=True)]).alias("family"),
        (1 / sum(F.exp(w - F.col("top")) for w in classes)).alias("probability"),
    )
    templates = F.broadcast(_templates(documents.sparkSession).groupBy("family").agg(F.collect_list("template").alias("templates")))  # as many rows as families
    near = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, F.col("pairs"))) / F.least(F.size(t), F.col("n_pairs"))))
    compared = found.where(F.col("family") != ORDINARY).join(templates, "family").withColumn("similarity", near)
    family = F.when(F.col("similarity") >= least, F.col("family")).otherwise(UNKNOWN)
    return compared.select("doc_id", "paragraph", family.alias("family"), "probability", "similarity")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return find_licenses(prepare(spark).read.parquet(f"{source_dir}/documents.parquet"))
