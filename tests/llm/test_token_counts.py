"""Test token counts from the lookup table and cache against the tokenizer library on full texts."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.writing import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    table,
    make_oversized_text,
)
from tillhouse.llm import queries
from tillhouse.llm.inputs import resolve_tokenizer_path
from tillhouse.llm.token_counts import (
    build_counter,
    count_tokens,
    build_boundary_table,
    summarise_pieces,
)

TRICKY_PIECES = [
    "a",
    "the",
    "É",
    "é",
    "à",
    "7",
    "٣",
    "'",
    "'s",
    "'ll",
    ".",
    ",",
    "!",
    "_",
    "<",
    "|",
    " ",
    " ",
    "\n",
    "\t",
    "\r\n",
    "\x0b",
    "\x1c",
    "\x7f",
    "\u0085",
    "\u00a0",
    "\u180e",
    "\u2003",
    "\u3000",
    "\u200b",
    "🙂",
    "漢",
    "<|endoftext|>",
    "<|endoftext",
    "  ",
]


def make_tricky_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TRICKY_PIECES, k=rng.randint(1, 30))) for _ in range(count)
    ]


def reference_token_counts(
    texts: list, tokenizer_name: str = "byte_bpe_50k.json"
) -> list[int]:
    if tokenizer_name.endswith(".model"):
        processor = SentencePieceProcessor(
            model_file=resolve_tokenizer_path(tokenizer_name)
        )
        return [len(processor.encode(text or "")) for text in texts]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]


@pytest.mark.parametrize(
    "name, settings",
    [
        ("byte_bpe_50k.json", {}),
        ("byte_bpe_50k.json", {"table_slots": 7, "cache_entries": 5}),
        ("word_bpe_49k.json", {}),
        ("piece_bpe_32k.model", {}),
    ],
)
def test_counts_match_reference_tokenizer_across_cache_tiers(spark, name, settings):
    texts = EDGE_CASE_TEXTS + make_tricky_texts(3000)
    docs = documents(spark, texts)
    results = collect_sorted(
        count_tokens(
            docs, build_counter(docs, resolve_tokenizer_path(name), **settings)
        )
    )
    assert [row.n_tokens for row in results] == reference_token_counts(texts, name)
    assert [row.n_bytes for row in results] == [
        len((text or "").encode()) for text in texts
    ]


def test_only_lookup_table_misses_are_cached(spark):
    counter = build_counter(
        documents(spark, [" often seen"] * 3), resolve_tokenizer_path()
    )
    counts = counter.count_texts(pa.array([" seen often", " often rarely rarely"]))
    assert counts.to_pylist() == [2, 3]
    assert counter.shared.value["cache"] == {b" rarely": 1}


def test_lookup_table_covers_corpus_regardless_of_text_count_or_length(spark):
    texts = [f" {chr(0x4E00 + i % 4000)}" for i in range(8000)] + [" lengthy" * 5000]
    docs = documents(spark, texts).repartition(4)
    counter = build_counter(docs, resolve_tokenizer_path())
    counter.count_texts(pa.array(texts))
    table_misses = counter.shared.value["cache"]
    assert b" lengthy" not in table_misses
    # About 15 of 4,000 pieces are left out of the table because of hash collisions.
    assert len(table_misses) < 40


def test_summary_is_bounded_and_retains_late_heavy_hitters():
    boundary_table = build_boundary_table(
        ".json", Path(resolve_tokenizer_path()).read_bytes()
    )
    texts = [f" w{i}" for i in range(3000)] + [" late", " later", " late"] * 200
    batches = pa.table({"text": texts}).to_batches(max_chunksize=70)
    summary = pa.Table.from_batches(
        summarise_pieces(iter(batches), boundary_table, counters=50)
    )
    estimates = {row["piece"].decode(): row["n"] for row in summary.to_pylist()}
    assert len(summary) <= 50 and {" late", " later"} <= set(estimates)
    for piece, count in Counter(texts).items():
        assert 0 <= count - estimates.get(piece, 0) <= len(texts) / 51


def test_handles_token_limit_and_edge_cases_without_shuffle(spark, capsys):
    long_text = make_oversized_text()
    rows = [
        (1, " a" * 512, "x"),
        (2, " a" * 513, None),
        (3, long_text, "x"),
        *[(None, None, None)] * 2,
    ]
    docs = table(spark, rows, "doc_id long, text string, n_tokens string")
    counter = build_counter(documents(spark, []), resolve_tokenizer_path())
    counts_df = count_tokens(docs, counter).drop("text")
    assert [(row.n_tokens, row.over_limit) for row in collect_sorted(counts_df)] == [
        (512, False),
        (513, True),
        (*reference_token_counts([long_text]), True),
        (0, False),
        (0, False),
    ]
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert count_tokens(documents(spark, []), counter).collect() == []


def test_sample_corpus_counts_match_reference(spark, sample_dir, sample_rows):
    results = collect_sorted(queries.token_counts(spark, sample_dir))
    expected = reference_token_counts([row["text"] for row in sample_rows("documents")])
    assert [row.n_tokens for row in results] == expected
