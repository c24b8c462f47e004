import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import queries
from fitloom.llm.dedup import passages
from fitloom.llm.dedup.passages import remove_repeated_passages
from fitloom.llm.dedup.suffix_array import suffix_array
from fitloom.runtime.workspace import ScratchSpace
from tests.llm.corpora import (
    to_multiset,
    by_id,
    documents,
    make_document_rows,
    edge_case_rows,
    generate_text,
)


def reference_passage_removal(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text, *_ in sorted(rows, key=by_id):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        remaining = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results.append((doc_id, len(data), sum(removal_mask), spans, remaining))
    return results


def run_passage_removal(docs_df, **options) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.spans)),
            bytes(row.remaining),
        )
        for row in remove_repeated_passages(docs_df, **options).collect()
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 2), max_size=120),
    st.sampled_from([1, 2, 3, 4, 7, 10, 28, 200]),
)
def test_suffix_array_is_sorted_to_requested_depth(symbols, depth):
    order = suffix_array(np.array(symbols), depth).tolist()
    prefixes = [symbols[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(symbols)))
    assert prefixes == sorted(prefixes)


def test_suffix_array_handles_symbols_too_large_to_pack():
    symbols = random.Random(1).choices([1, 2**40, 2**41], k=300)
    expected = sorted(range(300), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols), 300).tolist() == expected


def test_removal_requires_full_window_match(spark):
    passage = generate_text(1, 40).replace("é", "e")[:100]
    halves = [passage[:50], passage[50:]]
    rows = make_document_rows(
        [f"<{passage}>", f"({passage})", f"[{passage[:99]}]", *halves]
    )
    result_df = remove_repeated_passages(documents(spark, rows))
    assert to_multiset(result_df, "doc_id", "n_removed") == Counter(
        [(0, 0), (1, 100), (2, 0), (3, 0), (4, 0)]
    )


def test_edge_cases_and_periodic_texts(spark):
    shared = generate_text(2, 80)
    texts = [
        "a" * 200_000,
        "ab" * 70,
        "é" * 51,
        shared + shared,
        "x" + shared[30:] + generate_text(3, 30),
    ]
    rows = edge_case_rows() + make_document_rows(texts)
    assert run_passage_removal(documents(spark, rows)) == Counter(
        reference_passage_removal(rows, 100)
    )


@pytest.mark.parametrize(
    ("window", "group_bytes"), [(1, 99), (7, 2**19), (14, 40), (30, 200)]
)
def test_skewed_anchor_groups_are_split_without_missing_duplicates(
    spark, window, group_bytes
):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randrange(150))) for _ in range(120)
    ]
    rows = make_document_rows(texts)
    result = run_passage_removal(
        documents(spark, rows), min_bytes=window, group_bytes=group_bytes
    )
    assert result == Counter(reference_passage_removal(rows, window))


def test_peak_staged_segment_bytes_stay_below_half_of_input_size(spark, monkeypatch):
    bytes_by_folder = {}
    usage_samples = []
    original_stage = ScratchSpace.stage

    def instrumented_stage(scratch, df):
        staged_df = original_stage(scratch, df)
        if "content" in staged_df.columns:
            n_bytes = staged_df.selectExpr("sum(length(content))").first()[0] or 0
            bytes_by_folder[scratch.folder] = (
                bytes_by_folder.get(scratch.folder, 0) + n_bytes
            )
            usage_samples.append(
                sum(
                    size
                    for folder, size in bytes_by_folder.items()
                    if Path(folder).exists()
                )
            )
        return staged_df

    monkeypatch.setattr(ScratchSpace, "stage", instrumented_stage)
    monkeypatch.setattr(passages, "_MIN_PASS_BYTES", 1, raising=False)
    texts = [generate_text(seed, 200) for seed in range(30)]
    texts += [
        text[seed:] + generate_text(100 + seed, 30)
        for seed, text in enumerate(texts[:12])
    ]
    rows = make_document_rows(texts)
    assert run_passage_removal(documents(spark, rows).coalesce(2)) == Counter(
        reference_passage_removal(rows, 100)
    )
    assert 0 < max(usage_samples) < 0.5 * len("".join(texts).encode())


def test_empty_table(spark):
    assert not run_passage_removal(documents(spark, []))


def test_query_on_sample_data(spark, sample_dir, sample_rows):
    expected = Counter(
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(remaining).hexdigest())
        for doc_id, n_bytes, n_removed, spans, remaining in reference_passage_removal(
            sample_rows, 100
        )
    )
    assert to_multiset(queries.repeated_passages(spark, sample_dir), "*") == expected
