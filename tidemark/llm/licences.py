"""Licence notices in documents, by a classifier trained on the notices' wording.

A logistic regression over the notices' word pairs tells licence families
apart from each other and from ordinary paragraphs.  It learns from the
notices below, alone and inside ordinary paragraphs of the corpus, which also
are the unknown class.  All paragraphs of all documents take part: those with the
same of the notices' word pairs are one example, weighted by their number.  A
family is only reported above the probability that next to none of the ordinary
paragraphs held back from training reach, and if the paragraph really contains
most of one of the family's notices.

Scoring explodes every line into word pairs, the one across its end included,
and joins them with the model, whose size the notices bound; only pairs that the
model knows go on.  A paragraph is any two lines in a row, as notices are often
wrapped.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table, store

#: Family, the short notices and titles by which files declare it, and sentences that only its full text or header has.
NOTICES = {
    "agpl": [
        "licensed under the GNU Affero General Public License, version 3", "SPDX-License-Identifier: AGPL-3.0", "GNU Affero General Public License",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0", "Apache License Version 2.0, January 2004",
    ],
    "bsd": [
        "Use of this source code is governed by a BSD-style license", "Released under the BSD License", "SPDX-License-Identifier: BSD-3-Clause",
        "BSD 3-Clause License", "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    ],
    "cc-by": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License", "SPDX-License-Identifier: GPL-3.0",
        "GNU General Public License Version 3, 29 June 2007", "GNU General Public License Version 2, June 1991",
    ],
    "isc": [
        "ISC License", "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "lgpl": [
        "licensed under the GNU Lesser General Public License, version 2.1", "SPDX-License-Identifier: LGPL-2.1", "GNU Lesser General Public License",
    ],
    "mit": [
        "Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT", "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": ["subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0", "Mozilla Public License Version 2.0"],
    "proprietary": ["All rights reserved"],
    "public-domain": [
        "released into the public domain", "dedicated to the public domain under CC0 1.0", "free and unencumbered software released into the public domain",
    ],
}
#: Copyright lines of open licences say this too, so it only counts where no other family is found.
WEAKEST = "proprietary"
UNKNOWN = "unknown"
#: Weight of the notices alone, as a share of that of the ordinary paragraphs.
ALONE = 0.1
COVERAGE = 0.8
#: Share of held-back ordinary paragraphs that may exceed the cut.
FALSE_RATE = 0.001


def word_pairs(paragraph: Column) -> Column:
    """Neighbouring words joined by a space, with a null at the end; words are runs of letters and digits."""
    words = F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+")
    both = F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.size(words)).alias("b"))
    return F.transform(both, lambda z: F.concat(z["a"], F.lit(" "), z["b"]))


def notice_table(spark: SparkSession) -> DataFrame:
    """(family, notice, pairs) of the notices above."""
    rows = [F.struct(F.lit(f).alias("family"), F.lit(i).alias("notice"), F.lit(n).alias("text")) for i, (f, n) in enumerate((f, n) for f, ns in NOTICES.items() for n in ns)]
    return spark.range(1).select(F.inline(F.array(*rows))).select("family", "notice", "text", F.array_compact(word_pairs(F.col("text"))).alias("pairs"))


class LicenceModel:
    """Weights of the notices' word pairs per family, the cut, and the notices to compare with."""

    def __init__(self, docs: DataFrame, text_col: str = "text"):
        notices = notice_table(docs.sparkSession)
        self.notices = [(r.family, r.pairs) for r in notices.select("family", "pairs").collect()]
        self.pairs = sorted({p for _, ps in self.notices for p in ps})
        self.families = [UNKNOWN, *NOTICES]
        rows = store(self.examples(docs.select(F.col(text_col).alias("text")), notices), "licence_examples")
        vectors = CountVectorizerModel.from_vocabulary(self.pairs, inputCol="pairs", outputCol="features", minTF=1.0).setBinary(True).transform(rows)
        fitted = LogisticRegression(family="multinomial", weightCol="n", regParam=1e-4, elasticNetParam=0.5, maxIter=200).fit(vectors.where("not held_back"))
        self.weights, self.intercepts = fitted.coefficientMatrix.toArray().T.tolist(), list(fitted.interceptVector)
        chances = vector_to_array("probability")
        top = F.array_max(F.slice(chances, 2, len(NOTICES)))
        reached = fitted.transform(vectors.where("held_back")).agg(F.percentile(top, F.lit(1 - FALSE_RATE), F.col("n").cast("bigint"))).first()[0]
        self.cut = max(0.5, reached or 0.0)

    def examples(self, docs: DataFrame, notices: DataFrame) -> DataFrame:
        """(label, pairs, held_back, n): ordinary paragraphs, notices, and notices inside ordinary paragraphs, n of each."""
        lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).select(F.xxhash64("text").alias("draw"), F.array_compact(word_pairs(F.col("text"))).alias("all"))
        known = F.when(F.size("all") > 0, F.array_sort(F.array_intersect("all", F.array(*map(F.lit, self.pairs)))))
        notice, held_back = F.pmod("draw", F.lit(len(self.notices))).cast("int"), F.pmod(F.shiftright("draw", 32), F.lit(5)) == 0
        kinds = lines.groupBy(known.alias("pairs"), notice.alias("notice"), held_back.alias("held_back")).agg(F.count(F.lit(1)).cast("double").alias("n"))
        plain = store(kinds.where(F.col("pairs").isNotNull() & (self.coverage(F.col("pairs")) < COVERAGE)), "ordinary_paragraphs")
        each = max(1.0, ALONE * (plain.agg(F.sum("n")).first()[0] or 0.0) / len(self.notices))
        own = F.element_at(F.create_map(*(x for i, f in enumerate(self.families) for x in (F.lit(f), F.lit(float(i))))), F.col("family")).alias("label")
        alone = notices.select(own, "pairs", F.lit(False).alias("held_back"), F.lit(each).alias("n"))
        inside = plain.withColumnRenamed("pairs", "around").drop("held_back").join(F.broadcast(notices), "notice")
        inside = inside.select(own, F.concat("around", "pairs").alias("pairs"), F.lit(False).alias("held_back"), "n")
        return plain.select(F.lit(0.0).alias("label"), "pairs", "held_back", "n").union(alone).union(inside)

    def coverage(self, pairs: Column, family: Column | None = None) -> Column:
        """Largest part of one notice (of `family`) that stands in the paragraph."""
        share = lambda ps: F.size(F.array_intersect(pairs, F.array(*map(F.lit, ps)))) / F.lit(float(len(set(ps))))
        parts = [share(ps) if family is None else F.when(family == f, share(ps)).otherwise(0.0) for f, ps in self.notices]
        return F.greatest(*parts)

    def table(self, spark: SparkSession) -> DataFrame:
        """(pair, weights), as long as the notices have different word pairs."""
        return spark.createDataFrame(list(zip(self.pairs, self.weights)), "pair string, weights array<double>")


def find_licences(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, licence, probability, licences, n_notices) per row of `docs`.

    `licences` are the families of all confirmed notices in order of name,
    `licence` the one found with the highest probability, null if there is
    none.  "All rights reserved" makes a document proprietary only if it has no
    other notice.  Null and empty texts have no notices; repeated rows are
    reported each.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Each line with the first word of the next one, which makes the pair across the line's end.
    first_word = lambda line: F.regexp_extract(F.coalesce(line, F.lit("")), r"[\p{L}\p{N}]+", 0)
    split = rows.select("row", "id", F.split("text", "\n").alias("lines"))
    ahead = F.concat(F.slice(F.transform("lines", first_word), F.lit(2), F.size("lines")), F.array(F.lit("")))
    lines = split.select("row", "id", F.posexplode(F.zip_with("lines", ahead, lambda line, word: F.concat_ws(" ", line, word))).alias("line", "text"))
    pairs = lines.select("row", "id", "line", F.posexplode(word_pairs(F.col("text"))).alias("at", "pair"))
    # The first entry of each document stays, so that documents without notices are in the result.
    met = pairs.join(F.broadcast(model.table(docs.sparkSession)), "pair", "left").where("weights is not null or (line = 0 and at = 0)")
    # A line belongs to the paragraph it begins and to the one before it.
    placed = met.withColumn("line", F.explode(F.when(F.col("line") > 0, F.array(F.col("line") - 1, "line")).otherwise(F.array("line"))))
    once = placed.dropDuplicates(["row", "line", "pair"])
    sums = [F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)) + F.lit(b) for i, b in enumerate(model.intercepts)]
    scored = once.groupBy("row", "id", "line").agg(F.array(*sums).alias("scores"), F.collect_set(F.when(F.col("weights").isNotNull(), F.col("pair"))).alias("pairs"))
    best = F.array_max("scores")
    named = scored.withColumn("family", F.element_at(F.array(*map(F.lit, model.families)), F.array_position("scores", best).cast("int")))
    chance = 1 / F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - best))
    sure = (F.col("family") != UNKNOWN) & (chance > model.cut) & (model.coverage(F.col("pairs"), F.col("family")) >= COVERAGE)
    found = named.select("row", "id", F.when(sure, F.struct(chance.alias("probability"), "family", "line")).alias("found"))
    listed = found.groupBy("row", "id").agg(F.collect_list("found").alias("all"))
    others = F.filter("all", lambda f: f["family"] != WEAKEST)
    counted = listed.withColumn("all", F.when(F.size(others) > 0, others).otherwise(F.col("all")))
    # A notice on one line is found in both paragraphs that hold the line; the first of them counts.
    at = lambda shift: F.transform("all", lambda f: F.struct(f["family"].alias("family"), (f["line"] + shift).alias("line")))
    best = F.array_max("all")
    return counted.select(
        "id", best["family"].alias("licence"), best["probability"].alias("probability"), F.array_sort(F.array_distinct(F.transform("all", lambda f: f["family"]))).alias("licences"),
        F.size(F.array_except(at(0), at(1))).cast("bigint").alias("n_notices"),
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence families that every document declares."""
    docs = read_table(spark, base_dir, "documents")
    return find_licences(docs, LicenceModel(docs)).withColumnRenamed("id", "doc_id")
