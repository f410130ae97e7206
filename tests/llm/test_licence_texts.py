"""Whole licence texts as they are usually wrapped; the holders are made up for the test."""

from __future__ import annotations

from importlib import resources

from shoplytics.llm import licences

ISC_FILE = """Copyright (c) 2020, Some Body

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""" + licences._ISC.partition("all copies.")[2]


def test_whole_texts_are_known_however_they_are_wrapped(spark):
    known = dict(reversed(licences.KNOWN))
    stored = {f.name[:-4]: f.read_text() for f in resources.files(licences).joinpath("licence_texts").iterdir()}
    one_line = "Copyright 2021 Some Body. " + licences._MIT.replace("\n", " ")
    upper = "COPYRIGHT SOME BODY\n" + licences._MIT.upper().replace("COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS")
    texts = {"ISC": ISC_FILE, "MIT": one_line, "BSD-3-Clause": "Copyright Some Body\nAll rights reserved.\n" + known["BSD-3-Clause"]}
    cases = [*texts.items(), ("MIT", upper), *stored.items(), (None, "Copyright law protects authors.")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    rows = {r.doc_id: r for r in licences.find_licences(docs, licences.known_digests(spark)).collect()}
    assert [rows[i].text_licence for i in range(len(cases))] == [licence for licence, _ in cases]
    assert {"Apache-2.0", "GPL-3.0", "MPL-2.0"} <= set(stored) and rows[len(cases) - 1].text_digest
