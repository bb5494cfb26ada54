"""Tests for detecting verbatim and perturbed benchmark items. All questions are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm.writing import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_prose,
    table,
    make_oversized_text,
)
from tillhouse.llm import decontamination, queries
from tillhouse.llm.decontamination import (
    LeakRule,
    contamination_report,
    drop_contaminated,
)
from tillhouse.llm.templates import NAME, NUMBER, UNIT, WORD, tokenize

ITEM_TEMPLATE = (
    "{} walks {} {} to school and {} walks {} {} more than that. "
    "If {} meets {} on the way, how many {} has {} walked?"
)
ITEM = ITEM_TEMPLATE.format("Tom", 3, "km", "Ann", 2, "km", "Tom", "Ann", "km", "Tom")
SHORT_ITEM = "which gas do plants absorb?"
BENCHMARK = [(1, ITEM), (1, ITEM), (2, SHORT_ITEM), (3, "why so?"), (4, None), (5, "")]
BENCHMARK_SCHEMA = "item_id long, text string"

LEAKS = {
    "as written": ITEM,
    "other parameters": ITEM_TEMPLATE.format(
        "Zoë",
        "1,250.5",
        "miles",
        "Raj",
        "twelve",
        "miles",
        "Zoë",
        "Raj",
        "miles",
        "Zoë",
    ),
    "lower case": ITEM.lower(),
    "upper case": ITEM.upper(),
    "other punctuation": "“"
    + ITEM.replace(" ", " \n").replace("3 \nkm", "3km").replace(",", "—"),
    "a word put in": ITEM.replace("more than", "more, really, than"),
    "thirteen words": " ".join(ITEM.split()[:13]),
}
LONGER_PARAMETERS = ITEM_TEMPLATE.format(
    "Mary Ann",
    "twenty-five",
    "miles",
    "Mr. Raj Rao",
    "two hundred",
    "miles",
    "Mary Ann",
    "Mr. Raj Rao",
    "miles",
    "Mary Ann",
)
CLEAN_TEXTS = {
    "longer slots filled at random": ITEM_TEMPLATE.format(
        "Mary Ann",
        "twenty-five",
        "miles",
        "Raj Rao",
        "two hundred",
        "hours",
        "Lee Wu",
        "Kim Oh",
        "dollars",
        "Max Roe",
    ),
    "slots filled at random": ITEM_TEMPLATE.format(
        "Zoë", 4, "miles", "Raj", 5, "hours", "Lee", "Kim", "dollars", "Max"
    ),
    "slots of other kinds": ITEM_TEMPLATE.format(5, "Bo", 5, 6, "Cy", 5, 5, 6, 5, 5),
    "twelve words": " ".join(ITEM.split()[:12]),
    "shuffled": " ".join(sorted(ITEM.split())),
    "an item too short to tell": "why so?",
    "most of a short item": "which gas do plants",
}


@pytest.fixture(scope="module")
def reports(spark) -> dict:
    rng = random.Random(0)
    cases = {
        **LEAKS,
        **CLEAN_TEXTS,
        "two items": f"{SHORT_ITEM} {LEAKS['thirteen words']}",
    }
    cases["longer parameters"] = LONGER_PARAMETERS
    texts = {
        name: f"{make_prose(rng, 50)} {text} {make_prose(rng, 50)}"
        for name, text in cases.items()
    }
    texts |= {
        "end of a long text": f"{make_oversized_text()} {ITEM}",
        **dict(enumerate(EDGE_CASE_TEXTS)),
    }
    texts |= {"first half": "which gas do", "second half": "plants absorb"}
    report = contamination_report(
        documents(spark, texts.values()), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    return dict(zip(texts, collect_sorted(report), strict=True))


def test_numbers_names_and_units_become_typed_slots():
    tokens = tokenize(
        pa.array(["Tom paid $3.50 for Two kg!", "", "Éva paid € 9 for 12lbs"])
    )
    assert tokens.counts.tolist() == [7, 0, 7]
    assert tokens.kinds[:7].tolist() == [NAME, WORD, UNIT, NUMBER, WORD, NUMBER, UNIT]
    assert tokens.shapes[:7].tolist() == tokens.shapes[7:].tolist()


@pytest.mark.parametrize("case", [*LEAKS, "end of a long text"])
def test_leak_is_detected(reports, case):
    report = reports[case]
    assert (report.contaminated, report.item_id, report.slot_consistency) == (
        True,
        1,
        1,
    )
    assert report.reparameterised == (case == "other parameters")
    assert report.matched_tokens == (
        13 if case == "thirteen words" else len(ITEM.split())
    )


@pytest.mark.parametrize(
    "case", [*CLEAN_TEXTS, "first half", "second half", *range(len(EDGE_CASE_TEXTS))]
)
def test_clean_text_is_not_flagged(reports, case):
    assert reports[case][1:] == (False, 0, None, 0, 0, None, False)


def test_slot_matches_multiword_value(reports):
    # The item has 27 words, but "If Tom" is tokenized as a single name.
    assert reports["longer parameters"][1:] == (True, 1, 1, 26, 1, 1, True)


def test_reports_item_with_highest_coverage(reports):
    assert reports["two items"][1:6] == (True, 2, 2, 5, 1)


def test_filters_rows_by_text_with_broadcast_disabled(as_at_scale):
    clean_rows = [
        (1, "fine", "a"),
        (2, None, None),
        (None, "fine", "b"),
        (None, "fine", "b"),
    ]
    contaminated_rows = [
        (1, ITEM, "c"),
        (None, SHORT_ITEM, "d"),
        *[(3, LEAKS["other parameters"], "e")] * 50,
    ]
    docs = table(
        as_at_scale,
        clean_rows + contaminated_rows,
        "doc_id long, text string, document string",
    )
    benchmark = table(as_at_scale, [(None, ITEM), (None, SHORT_ITEM)], BENCHMARK_SCHEMA)
    assert collect_sorted(drop_contaminated(docs, benchmark)) == clean_rows


def test_boilerplate_creates_no_candidate_pairs_but_counts_in_matches(
    as_at_scale, monkeypatch
):
    rng = random.Random(0)
    phrase = "which of the following is the best answer to"
    items = [f"{phrase} {letter}x {make_prose(rng, 20)}" for letter in "abcdefghijkl"]
    texts = [f"{phrase} this {make_prose(rng, 20)}" for _ in range(30)]
    texts += [
        items[3],
        " ".join(items[5].split()[:13]),
        " ".join(items[7].split()[:12]),
    ]
    docs = documents(as_at_scale, texts)
    benchmark = table(as_at_scale, enumerate(items), BENCHMARK_SCHEMA)
    original_alignments = decontamination._alignments
    pair_counts = []

    def alignments_spy(hits):
        pair_counts.append(hits.select("document", "item").distinct().count())
        return original_alignments(hits)

    monkeypatch.setattr(decontamination, "_alignments", alignments_spy)
    filtered, exhaustive = [
        sorted(decontamination.find_leaks(docs, benchmark, rule).collect())
        for rule in (LeakRule(), LeakRule(stock_uses=100))
    ]
    assert filtered == exhaustive
    assert [(leak.document.doc_id, leak.item_id) for leak in filtered] == [
        (30, 3),
        (31, 5),
    ]
    assert pair_counts == [3, len(texts) * len(items)]


def test_benchmark_items_are_deduplicated(spark):
    benchmark = table(
        spark, [(item_id, ITEM) for item_id in (9, None, 4, 7)], BENCHMARK_SCHEMA
    )
    (report,) = contamination_report(documents(spark, [ITEM]), benchmark).collect()
    assert (report.n_items, report.item_id) == (1, 4)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        contamination_report(
            documents(spark, []), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [ITEM]), table(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )


def test_sample_corpus_report_matches_brute_force_search(
    spark, sample_dir, sample_rows
):
    def normalise_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalise_text, sample_rows("benchmark")))
    texts = map(normalise_text, sample_rows("documents"))
    expected = [any(item in text for item in items) for text in texts]
    report = collect_sorted(queries.benchmark_contamination(spark, sample_dir))
    assert [row.contaminated for row in report] == expected
    assert any(expected)
