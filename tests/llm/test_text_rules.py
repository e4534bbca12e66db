"""Quality rules, personal data and license scans against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tunelens.llm.licenses import find_licenses
from tunelens.llm.personal_data import find_personal_data
from tunelens.llm.quality import rate_quality

from .support import ODD_TEXTS, documents, keyed, random_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            inside |= set(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(inside),
    )


def test_quality_counts(spark):
    texts = ODD_TEXTS + random_texts(["a", "b#", "<c>", "é"], 150, 60, 1) + random_texts(["x", "y y y y"], 50, 200, 2)
    rated = keyed(rate_quality(documents(spark, texts)).select("doc_id", "quality.*"))
    for i, text in enumerate(texts):
        n, *_, repeated = expected = counted(text)
        row = rated[i]
        assert tuple(row[1:6]) == expected, text
        assert row.base_failed == (n < 20 or 100 * repeated > 30 * n)
        assert not (row.base_failed and row.kept)


def test_quality_rejects_text_unlike_its_language(spark):
    letters = "abcdefghijklmnopqrst"
    good = [" ".join(f"the hill{a}{b} of stone{b} is in a town{a}{b}" for b in letters) for a in letters]
    junk = " ".join(f"#{i}$%{i * 7}" for i in range(150))
    docs = documents(spark, [*good, junk]).withColumn("lang", F.lit("en"))
    kept = {r.doc_id for r in rate_quality(docs).where("quality.kept").collect()}
    assert kept == set(range(20))


def test_quality_limits_follow_the_length_of_the_text(spark):
    letters = "abcdefghijklmnopqrst"
    good = [" ".join(f"the hill{a}{b} of stone{b} is in a town{a}{b}" for b in letters) for a in letters]
    short = [" ".join(text.split()[:45]) for text in good[:5]]
    junk = [" ".join(f"brel{b}{c}" for b in letters for c in letters[:n]) for n in (2, 4, 15)]  # made-up words only
    docs = documents(spark, [*good, *short, *junk]).withColumn("lang", F.lit("en"))
    kept = {r.doc_id for r in rate_quality(docs).where("quality.kept").collect()}
    assert kept == set(range(25))


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits_of(text):
    return re.sub("[^0-9]", "", text)


CHECKS = {
    "email": (EMAIL, lambda v: True),
    "ip": (IP, lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (CARD, lambda v: 13 <= len(digits_of(v)) <= 19 and luhn(digits_of(v))),
    "phone": (PHONE, lambda v: 9 <= len(digits_of(v)) <= 15),
}


def test_personal_data_finds_every_base_span(spark):
    # Made-up addresses and numbers, cut up and glued together to give near misses.
    parts = ["a@b.co", "@", ".", "x_y%", "10.0.0.255", "1.2.3", "4111 1111-1111 1111", "79927398713", "0", "+49 (30) 123-4567", "+", "-", "é\U0001f600", "256", "mail", "a-b.c"]
    texts = ODD_TEXTS + random_texts(parts, 600, 14, 3) + ["+1 " + "(" * 30_000, "1" * 30_000, "a." * 20_000, "1.1.1.1 " * 300]
    found = keyed(find_personal_data(documents(spark, texts)))
    for i, text in enumerate(texts):
        expected = [
            (kind, m.start(), m.end())
            for kind, (pattern, valid) in CHECKS.items()
            for m in pattern.finditer(text or "")
            if valid(m[0])
        ]
        spans = [(s.kind, s.start, s.end) for s in found[i].personal_data]
        assert [s for s in spans if s[0] in CHECKS] == expected, (text or "")[:200]


def test_personal_data_checksums_and_context(spark):
    # Published example account number, the same with a wrong digit, and a made-up social security number.
    texts = ["DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00", "ssn 123-45-6789", "part 123-45-6789"]
    found = keyed(find_personal_data(documents(spark, texts)))
    kinds = [{s.kind for s in found[i].personal_data} for i in range(4)]
    assert "iban" in kinds[0] and "iban" not in kinds[1]
    assert "ssn" in kinds[2] and "ssn" not in kinds[3]


def test_accounts_end_where_their_country_says(spark):
    # Published example account numbers with words, or another account, behind them.
    accounts = ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "NO93 8601 1117 947"]
    texts = [f"IBAN {a} BIC GKCCBEBB" for a in accounts] + [" ".join(accounts)]
    found = keyed(find_personal_data(documents(spark, texts)))
    spans = [[texts[i][s.start : s.end] for s in found[i].personal_data if s.kind == "iban"] for i in range(5)]
    assert spans == [*([a] for a in accounts), accounts]


PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
TOKEN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_license_phrases(spark):
    parts = ["GNU", "general", "public", "license", "apache", "cc", "by", "MIT", "x", "-", "/", "é", "K"]
    texts = ODD_TEXTS + random_texts(parts, 300, 30, 4) + random_texts(["cc", "by", "mit license"], 10, 900, 5)
    texts += ["x " * 63 + "gnu general public license" + " y" * 200, "x " * 127 + "mit license"]
    found = keyed(find_licenses(documents(spark, texts)))
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for i, text in enumerate(texts):
        words = TOKEN.findall((text or "").translate(lower))
        places = [
            (at, label)
            for phrase, label in PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        got = found[i].licenses
        assert (got.n_words, got.n_places, got.phrases) == (len(words), len(places), sorted({x for _, x in places}))
        assert (got.first_word, got.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(got.phrases) <= set(got.labels) and 0 <= got.score <= 1


def test_license_notice_with_a_missing_word(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that these conditions hold"
    found = keyed(find_licenses(documents(spark, [notice, notice.replace("binary forms", "") + " only"])))
    assert found[0].licenses.labels == ["bsd"] and found[1].licenses.labels == []


def test_license_names_versions_and_identifiers(spark):
    expected = {
        "the GNU General Public License, version 2 of it": ["gpl", "gpl-2"],
        "GNU General Public License version 3": ["gpl", "gpl-3"],
        "The lesser evil is the GNU General Public License": ["gpl"],
        "the GNU Lesser General Public License": ["lgpl"],
        "cc by pictures. We sa hello. nc": ["cc-by"],
        "CC-BY-SA 4.0": ["cc-by", "cc-by-sa"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "SPDX-License-Identifier: GPL-3.0-only": ["gpl-3"],
        "Licensed under the Apache License, Version 2.0": ["apache", "apache-2"],
        "(c) Someone. All rights reserved.": ["all-rights-reserved"],
        "reserved rights": [],
    }
    found = keyed(find_licenses(documents(spark, list(expected))))
    assert [found[i].licenses.labels for i in range(len(expected))] == list(expected.values())


@pytest.mark.parametrize("operator", [rate_quality, find_personal_data, find_licenses])
def test_empty_tables_and_clashing_columns(spark, operator):
    docs = documents(spark, ["one two", None])
    assert operator(docs.where("doc_id < 0")).count() == 0
    clashing = docs.selectExpr("*", "1 as words", "2 as mark", "3 as `a.b`", "4 as spans", "5 as h", "6 as quality")
    result = operator(clashing, into="quality")
    assert sorted(result.columns) == sorted(clashing.columns)
    assert result.count() == 2
