"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelkit.llm import bpe, queries
from panelkit.llm.pretokens import PreTokenizer
from panelkit.llm.transducer import Transducer, compile_transducer
from panelkit.llm.vocabulary import Vocabulary
from tests.compare import assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
LIBRARY = Tokenizer.from_file(str(TOKENIZER_PATH))
VOCABULARY = Vocabulary(TOKENIZER_PATH.read_text())
SPLITTER = PreTokenizer(VOCABULARY.special)
EDGE_CASE_FRAGMENTS = [
    *"'' \n\t\x1c\x85 　stmdS1½!é😀",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "ab" * 40,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map("".join)
)


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None, derandomize=True, max_examples=500)
def test_split_and_merge_match_reference_tokenizer(texts):
    words, offsets = SPLITTER.split(pa.array(texts, pa.string()))
    ids = VOCABULARY.merge(words)
    assert [
        ids[a:b].flatten().to_pylist() for a, b in zip(offsets, offsets[1:])
    ] == list(map(library_ids, texts))


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260))))
@settings(database=None, deadline=None, derandomize=True)
def test_decode_matches_reference_tokenizer(id_lists):
    decoded = VOCABULARY.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [
        LIBRARY.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


@given(
    st.dictionaries(
        st.text("ab\0ÿ", max_size=5).map(str.encode),
        st.lists(st.integers(0, 2), max_size=3),
    )
)
@settings(database=None, deadline=None, derandomize=True)
def test_transducer_accepts_only_lexicon_words(lexicon):
    words = [
        b"",
        *lexicon,
        *(word + b"a" for word in lexicon),
        *(word[:-1] for word in lexicon),
    ]
    accepted, ids = Transducer(compile_transducer(lexicon)).look_up(pa.array(words))
    assert [
        word_ids if is_accepted else None
        for word_ids, is_accepted in zip(ids.to_pylist(), accepted)
    ] == list(map(lexicon.get, words))


def test_transducer_shares_suffixes(tmp_path):
    stems = {b"a": 1, b"b": 2, b"c": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    lexicon = {
        stem + suffix: [stem_id, suffix_id]
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    compile_transducer(lexicon).tofile(tmp_path / "lexicon")
    # One arc per stem, one per suffix letter, one end-of-word arc, and the closing arc.
    assert Transducer.map_file(str(tmp_path / "lexicon")).n_arcs == 3 + 5 + 1 + 1


def test_token_digests_match_reference_on_sample(spark, sample):
    expected = []
    for doc_id, text in corpus.read_sample_column(sample, "documents", "text").items():
        ids = library_ids(text)
        digest_inputs = ",".join(map(str, ids)), LIBRARY.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert_rows_equal(queries.token_digests(spark, sample), expected)


@pytest.mark.parametrize("lexicon_words", [0, 5, 1000])
def test_edge_case_rows_round_trip_for_any_lexicon_size(spark, lexicon_words):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "it's <|endoftext|> over"),
        (None, "it's <|endoftext|> over"),
        (4, "one"),
    ]
    docs_df = make_documents_df(spark, [(*row, None) for row in rows])
    codec = bpe.compile_codec(docs_df, str(TOKENIZER_PATH), lexicon_words=lexicon_words)
    assert_rows_equal(
        bpe.encode(docs_df, codec),
        [(doc_id, library_ids(text)) for doc_id, text in rows],
    )
    assert_rows_equal(
        bpe.decode(bpe.encode(docs_df, codec), codec),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_handles_empty_table_and_null_token_ids(spark):
    codec = bpe.compile_codec(make_documents_df(spark, []), str(TOKENIZER_PATH))
    assert bpe.round_trip(make_documents_df(spark, []), codec).collect() == []
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 65])], "doc_id long, ids array<int>"
    )
    assert_rows_equal(bpe.decode(encoded_df, codec), [(1, ""), (2, "ab")])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(TOKENIZER_PATH.with_name("word_bpe_49k.json").read_text())
