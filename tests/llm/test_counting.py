import random
import string
from collections import Counter

import pytest
from tokenizers.models import BPE

from fitloom.llm import queries
from fitloom.llm.tokens.counting import count_tokens, running_token_counts
from fitloom.llm.tokens.transducer import (
    START_STATE,
    CountingTransducer,
    compile_merges,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_document_rows,
    edge_case_rows,
    generate_text,
)
from tests.llm.vocabularies import MERGES_PATH, generate_fuzz_texts, library_tokenizer


def reference_counts(rows: list[tuple]) -> Counter:
    texts = [row[1] or "" for row in rows]
    encoded = library_tokenizer().encode_batch(texts, add_special_tokens=False)
    return Counter(
        (r[0], len(text.encode()), len(e)) for r, text, e in zip(rows, texts, encoded)
    )


@pytest.mark.parametrize("seed", range(40))
def test_counts_match_huggingface_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 25:
        pair = tuple(
            rng.choices(tokens, [1 / len(token) ** 2 for token in tokens], k=2)
        )
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    model = BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    transducer = CountingTransducer(
        *compile_merges([(a.encode(), b.encode()) for a, b in merges])
    )
    for _ in range(60):
        text = "".join(
            token * rng.choice([1, 1, 1, 30]) for token in rng.choices(tokens, k=60)
        )
        assert transducer.finish(START_STATE, text.encode()) == len(
            model.tokenize(text)
        )
        assert transducer.run(START_STATE, text.encode())[0] in transducer.states_after(
            text.encode()
        )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="must come after"):
        compile_merges([(b"ab", b"c"), (b"a", b"b")])


@pytest.mark.parametrize(("chunk_bytes", "fan_in"), [(5, 200), (97, 1024)])
def test_chunk_boundaries_inside_words_characters_and_special_tokens(
    spark, chunk_bytes, fan_in
):
    letters = "".join(random.Random(1).choices(string.ascii_lowercase, k=2000))
    long_runs = [
        letters,
        "a" * 1501,
        "-" * 1777,
        " " * 900 + "x",
        "漢字" * 300,
        "ÃÂ" * 400,
    ]
    rows = make_document_rows(
        generate_fuzz_texts(40, most_bits=500) + long_runs + ["<|endoftext|>" * 90]
    )
    counts_df = count_tokens(
        documents(spark, rows), MERGES_PATH, chunk_bytes=chunk_bytes, fan_in=fan_in
    )
    assert to_multiset(counts_df, "*") == reference_counts(rows)


def test_edge_cases_and_text_spanning_multiple_tasks(spark):
    rows = edge_case_rows() + make_document_rows([generate_text(1, 200_000)])
    assert to_multiset(
        count_tokens(documents(spark, rows), MERGES_PATH), "*"
    ) == reference_counts(rows)


def test_running_counts(spark):
    docs_df = documents(spark, make_document_rows([" the" * 10]))
    counts_df = running_token_counts(docs_df, MERGES_PATH, chunk_bytes=16)
    assert sorted(to_multiset(counts_df, "end_byte", "n_tokens")) == [
        (16, 4),
        (32, 8),
        (40, 10),
    ]


def test_empty_table(spark):
    assert count_tokens(documents(spark, []), MERGES_PATH).collect() == []


def test_query_on_sample_data(spark, sample_dir, sample_rows):
    expected = Counter(
        (*row, row[2] > 1024) for row in reference_counts(sample_rows).elements()
    )
    assert to_multiset(queries.token_counts(spark, sample_dir), "*") == expected
