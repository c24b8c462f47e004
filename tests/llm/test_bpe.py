import hashlib
from collections import Counter

import pyarrow as pa
import regex

from fitloom.llm import queries
from fitloom.llm.common.arrays import binary_column, to_byte_buffers
from fitloom.llm.tokens.bpe import Codec, decode_ids, encode_texts
from fitloom.llm.tokens.pieces import SPLIT_PATTERN, character_kinds, piece_starts
from fitloom.llm.tokens.vocabulary import read_vocabulary, spell, unspell
from tests.llm.corpora import to_multiset, documents, make_document_rows, edge_case_rows
from tests.llm.vocabularies import (
    MERGES_PATH,
    RANKS_PATH,
    generate_fuzz_texts,
    library_tokenizer,
    rank_encoding,
)


def test_byte_to_unicode_mapping_round_trips():
    assert spell(b" a\n\xff") == "ĠaĊÿ"
    assert unspell(spell(bytes(range(256)))) == bytes(range(256))


def test_pretokenization_matches_split_pattern():
    texts = generate_fuzz_texts(20_000, most_bits=8)
    data, offsets = to_byte_buffers(pa.array(texts))
    pieces = binary_column(data, piece_starts(data, offsets, character_kinds()))
    expected = [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]
    assert pieces.to_pylist() == expected


def test_encoding_matches_tiktoken_on_assigned_unicode_planes():
    code_points = [*range(0xD800), *range(0xE000, 0x33500), *range(0xE0000, 0xE0200)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    ids, merges, _ = read_vocabulary(RANKS_PATH)
    encoded = Codec(ids, merges, character_kinds()).encode(pa.array([text]))
    assert encoded.values.to_numpy().tolist() == rank_encoding().encode_ordinary(text)


def test_edge_cases_match_tiktoken_and_round_trip(spark):
    rows = edge_case_rows() + make_document_rows(
        generate_fuzz_texts(500) + ["a" * 50_000]
    )
    encoded_df = encode_texts(documents(spark, rows), RANKS_PATH)
    expected = Counter(
        (row[0], *rank_encoding().encode_ordinary(row[1] or "")) for row in rows
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded_df.collect()) == expected
    decoded = to_multiset(decode_ids(encoded_df, RANKS_PATH), "doc_id", "text")
    assert decoded == Counter((row[0], row[1] or "") for row in rows)


def test_offsets_match_huggingface_tokenizer(spark):
    texts = [text for text in generate_fuzz_texts(400) if "<|endoftext|>" not in text]
    for row in encode_texts(
        documents(spark, make_document_rows(texts)), MERGES_PATH
    ).collect():
        expected = library_tokenizer().encode(texts[row.doc_id])
        assert (row.ids, list(zip(row.starts, row.ends))) == (
            expected.ids,
            expected.offsets,
        )


def test_decodes_partial_characters_and_unknown_ids(spark):
    ids = rank_encoding().encode_ordinary("𝔘")
    id_lists = [ids[:1], ids[1:], [-1, None, 10**6], None, []]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    head, tail, *rest = sorted(decode_ids(encoded_df, RANKS_PATH).collect())
    assert (head.decoded + tail.decoded).decode() == "𝔘"
    assert [row.text for row in (head, *rest)] == ["�", "�" * 3, "", ""]


def test_empty_table(spark):
    assert (
        decode_ids(encode_texts(documents(spark, []), RANKS_PATH), RANKS_PATH).collect()
        == []
    )


def test_query_on_sample_data(spark, sample_dir, sample_rows):
    def build_expected_row(doc_id, text, *_):
        ids = rank_encoding().encode_ordinary(text or "")
        hash_inputs = (",".join(map(str, ids)), text or "")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = Counter(build_expected_row(*row) for row in sample_rows)
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir), "*") == expected
