"""Licence scans, against a plain search for phrases and notices written for the tests."""

import re

import pytest

from portlake.llm import jobs, licenses


def search(text):
    """Words, and all places of the fixed phrases, by looking at every word."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def check(got, texts):
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == search(texts[r.doc_id]), texts[r.doc_id]
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_phrases_in_all_documents(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    check(jobs.document_licenses(spark, tables).collect(), texts)


def test_phrases_in_odd_texts(documents):
    texts = dict(enumerate([
        None, "", "...", "cc", "CC-BY", "cc by cc by, CC BY", "cc bycc by", "all rights reserved all rights reserved",
        "General Public License general public licence", "Key ALL RIGHTS RESERVED", "İcc by", "a\x00cc\x7fby",
        "x " * 200_000 + "cc by", "all rights reserved " * 20_000, "cc\n\nby 4.0 1 2 3", "accc by", "é cc by é"]))
    check(licenses.scan_licenses(documents(list(texts.items()))).collect(), texts)
    assert licenses.scan_licenses(documents([])).count() == 0


NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "GNU Lesser General Public License v2.1 or (at your option) any later version": "gpl,lgpl-2.1",
    "SPDX-License-Identifier: MPL-2.0": "mpl",
    "Released under the terms of the MIT License.": "mit",
    "Apache License, Version 2.0": "apache",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa",
    "Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "(c) 2020 by the authors. All rights reserved.": "reserved",
    "He got his driving licence and came back mit dem Auto.": "",
    "Available under the Eclipse Public License; parts under the BSD 3-Clause License": "bsd-3-clause,epl",
    "a text about mit and apache without a notice": "",
}


def test_notices_get_their_labels(documents):
    texts = list(enumerate(NOTICES))
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(texts)).collect()}
    assert {text: got[i].labels for i, text in texts} == NOTICES
    assert all((got[i].score > 0) == bool(NOTICES[text]) for i, text in texts)


def test_rules_are_many_ordered_and_gated():
    rules = licenses.signatures()
    assert len(rules) > 200 and len({pattern for *_, pattern in rules}) == len(rules)
    for _, _, confidence, pattern in rules:
        assert pattern.count("<") - pattern.count("(?<") == 1 and 0 < confidence <= 1
        re.compile(pattern)


def test_no_python_runs_in_a_licence_scan(documents):
    plan = licenses.scan_licenses(documents([(1, "cc by")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
