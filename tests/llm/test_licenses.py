"""License names against a plain search, and notices with changed words, in made-up texts."""

import re

import pytest

from txnlake.llm import licenses

TEXTS = [
    None,
    "",
    " \n-- ",
    "license",
    "MIT License",
    "The mit-license; the MIT\nLICENSE, not the MIT open license or an xmit license",
    "GNU General Public License, apache license and mit license mit license",
    "general public general public license",
    "prose " * 50_000 + "Apache License",
    "mit license " * 20_000,
    "émit license mité license",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "Permission is hereby kindly granted, free of charge, to any person obtaining a copy of this software",
    "Permission to any person; free of charge; a copy of this text is granted",
    "Licensed under CC BY-NC 4.0.",
    "Licensed under CC BY 4.0.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], "x", 1), (None, TEXTS[6], "x", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, label string, row int").repartition(3)


def plain(text):
    words = [w for w in re.split(licenses.SEPARATORS, (text or "").lower()) if w]
    places, labels = [], set()
    for name, label in licenses.NAMES.items():
        name = name.split()
        found = [i for i in range(len(words)) if words[i : i + len(name)] == name]
        places += found
        labels |= {label} if found else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_names_equal_plain_search(docs):
    rows = licenses.license_scan(docs).collect()
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == sorted([*range(len(TEXTS)), 4])
    for r in rows:
        text = TEXTS[6 if r.doc_id is None else r.doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), r.doc_id
        assert 0 <= r.score <= 1 and (r.score == 1 or not r.base_labels)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_notices_with_changed_words(docs):
    labels = {r.doc_id: r.labels for r in licenses.license_scan(docs).collect()}
    assert (labels[11], labels[12], labels[13], labels[14], labels[15]) == ("mit", "mit", "", "cc-by-nc", "cc-by")


def test_no_documents(spark):
    assert licenses.license_scan(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_plan_has_no_python(docs):
    plan = licenses.license_scan(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
