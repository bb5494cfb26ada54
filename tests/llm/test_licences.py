"""Test the licence index against brute-force template matching. All notices are synthetic."""

import random
import re

import pytest

from tests.llm.writing import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    table,
    make_oversized_text,
)
from tillhouse.llm import queries
from tillhouse.llm.licence_templates import TEMPLATES, LicenceTemplate
from tillhouse.llm.licences import build_index, scan_licences

BASE_PHRASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def base_by_hand(text: str | None) -> tuple:
    words = words_of(text)
    matches = [
        (pos, label)
        for phrase, label in BASE_PHRASE_LABELS.items()
        for pos, word in enumerate(words)
        if phrase.startswith(word)
        and words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def brute_force_match(template: LicenceTemplate, words: list[str]) -> bool:
    template_words = words_of(template.text)
    word_at = dict(enumerate(words)).get
    shifts = range(-template.slack, template.slack + 1)
    key_phrase_offsets = [
        (
            phrase,
            next(
                i
                for i in range(len(template_words))
                if template_words[i : i + len(phrase)] == phrase
            ),
        )
        for phrase in map(words_of, template.key_phrases)
    ]

    def occurs_near(phrase: list[str], pos: int) -> bool:
        return any(
            [word_at(pos + shift + n) for n in range(len(phrase))] == phrase
            for shift in shifts
        )

    return any(
        all(
            occurs_near(phrase, start + offset) for phrase, offset in key_phrase_offsets
        )
        and sum(
            occurs_near([word], start + offset)
            for offset, word in enumerate(template_words)
        )
        >= template.min_coverage * len(template_words)
        for start in range(-len(template_words), len(words))
    )


def make_garbled_text(rng: random.Random) -> str:
    words = rng.choice(TEMPLATES).text.split()
    for _ in range(rng.randint(0, 5)):
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], ["some", "other"]]
        )
    return " ".join(words)


def test_indexed_scan_matches_brute_force_search(spark):
    rng = random.Random(0)
    texts = [make_garbled_text(rng) for _ in range(300)]
    expected = [
        {
            n
            for n, template in enumerate(TEMPLATES)
            if brute_force_match(template, words_of(text))
        }
        for text in texts
    ]
    assert 50 < sum(map(bool, expected)) < 280
    docs = documents(spark, texts)
    for corpus in (docs, documents(spark, [])):
        scanned = collect_sorted(scan_licences(docs, build_index(corpus)))
        assert [
            {match.template for match in row.matches} for row in scanned
        ] == expected


def test_notices_match_once_per_occurrence_and_require_key_phrases(spark):
    rows = [
        (1, "Intro. Licensed under the Apache License, Version 2.0. " * 2, "x"),
        (2, "This is released under the MIT License", None),
        (3, "Licensed under the Apache Helicopter, Version 2.0", "x"),
        (4, "all rights", "x"),
        (5, "reserved", "x"),
        *[(None, "CC BY-NC", "x")] * 2,
    ]
    docs = table(spark, rows, "doc_id long, text string, matches string")
    scanned = collect_sorted(scan_licences(docs, build_index(docs)))
    assert [[match[1:] for match in row.matches] for row in scanned] == [
        [("apache-2.0", 1, 9, 1.0), ("apache-2.0", 10, 18, 1.0)],
        [("mit", 2, 7, 0.8)],
        [],
        [],
        [],
        *[[("cc-by", 0, 2, 1.0), ("cc-by-nc", 0, 3, 1.0)]] * 2,
    ]
    assert scan_licences(documents(spark, []), build_index(docs)).collect() == []


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="not part of its template"):
        build_index(
            documents(spark, []), [LicenceTemplate("own", "use it freely", ("never",))]
        )


def test_base_phrases_match_reference_on_sample_and_edge_cases(
    spark, sample_rows, tmp_path
):
    texts = [row["text"] for row in sample_rows("documents")] + EDGE_CASE_TEXTS
    texts += ["cc by " * 5000, "CC_BY cc\u00a0by écc by"]
    texts += [make_oversized_text() + " All\nRIGHTS reserved"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    scanned = collect_sorted(queries.licence_scan(spark, str(tmp_path)))
    assert [row[1:6] for row in scanned] == list(map(base_by_hand, texts))
    assert {row.labels for row in scanned} == {
        "",
        "apache-2.0",
        "cc-by",
        "cc-by,cc-by-nc",
        "gpl,gpl-3.0",
        "mit",
        "reserved",
    }
    assert all(
        (row.score > 0) == bool(row.labels) and row.score <= 1 for row in scanned
    )
