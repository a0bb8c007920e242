"""Families of notices in wordings the model has not seen, and no licence where there is none."""

import os

import pytest

from tidemark.llm.licences import LicenceModel, find_licences, notice_table
from tidemark.session import read_table

NOTICES = {
    "mit": "This file is released under the MIT License.",
    "apache": "Copyright 2020. Licensed under the Apache License, Version 2.0 (the License);",
    "gpl": "It is free software, licensed under the terms of the GNU General Public License as published",
    "cc-by-nc": "Text and images: licensed under CC BY-NC 4.0.",
    "cc-by-sa": "Text and images: licensed under CC BY-SA 4.0.",
    "proprietary": "(c) 2021 Example Company, all rights reserved!",
}


#: Headers and openings of full texts, wrapped as files have them.
FULL_TEXTS = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal"),
    ("mit", "MIT License\n\nCopyright (c) 2020 Example"),
    ("lgpl", "# You may use it under the terms of the GNU Lesser General\n# Public License as published by the Free Software Foundation"),
    ("bsd", "Copyright (c) 2019, Example. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"),
    ("gpl", " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3"),
    ("isc", "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that"),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
]


@pytest.fixture(scope="module")
def trained(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
    return docs, LicenceModel(docs)


def test_wrapped_lines_and_full_texts(spark, trained):
    frame = spark.createDataFrame([(i, f"First\n{t}\nlast") for i, (_, t) in enumerate(FULL_TEXTS)], "doc_id int, text string")
    got = {r.id: (r.licence, r.licences, r.n_notices) for r in find_licences(frame, trained[1]).collect()}
    assert got == {i: (f, [f], 1) for i, (f, _) in enumerate(FULL_TEXTS)}


def test_families(spark, trained):
    docs, model = trained
    rows = [(i, f"Some words first.\n{n}\nAnd of the others after.") for i, n in enumerate(NOTICES.values())]
    rows += [(20, "You need a licence to drive; the public is under the license of the general version."), (21, None), (22, ""), (23, "of the " * 200_000), (None, rows[0][1]), (24, rows[0][1] + "\n" + rows[1][1]), (24, "x")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, line int")
    got = find_licences(frame, model).collect()
    assert len(got) == len(rows)
    assert {r.id: r.licence for r in got if r.id is not None and r.id < 20} == dict(enumerate(NOTICES))
    assert [r.licence for r in got if r.id is None] == ["mit"]
    assert all(r.licence is None and r.n_notices == 0 for r in got if r.id in (20, 21, 22, 23))
    assert sorted(r.licences for r in got if r.id == 24) == [[], ["apache", "mit"]]
    assert find_licences(frame.limit(0), model).count() == 0
    own = find_licences(docs, model)
    lines = {r.doc_id: "licen" in r.text.lower() or "all rights reserved" in r.text.lower() for r in docs.collect()}
    assert {r.id: r.licence is not None for r in own.collect()} == lines


def test_every_paragraph_is_learned_from(spark):
    docs = spark.range(1000).selectExpr("concat('line ', id, ' of the text\nand one more ', id) as text")
    model = LicenceModel(docs)
    rows = model.examples(docs, notice_table(spark))
    assert rows.where("label = 0").selectExpr("sum(n)").first()[0] == 2000


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert find_licences(docs, LicenceModel(docs)).count() == 0
