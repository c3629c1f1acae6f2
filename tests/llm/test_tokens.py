"""Test token IDs and token files against whole-text encoding by the tokenizers library. All texts are synthetic."""

import zlib
from itertools import accumulate
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tests.helpers import collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    token_ids,
    tokenizer_path,
    with_conflicting_columns,
)
from tillbeat.llm import tokenizing
from tillbeat.llm.corpus import read_corpus
from tillbeat.llm.token_files import (
    TokenPart,
    read_token_files,
    stored_tokens,
    write_token_files,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000.,'aZ7é¿…中🙂",
    "'s",
    "'ll",
    "  ",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.Encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 1)
    return [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)
        | strategies.text(),
        min_size=1,
    )
)
def test_fragment_encoding_matches_whole_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == [token_ids(text, 1) for text in texts]


def test_encoding_is_correct_after_full_cache_resets(encoder):
    with mock.patch.object(tokenizing, "MEMO_IDS", 100):
        for seed in (1, 2, 1):
            assert encode_texts(encoder, [prose(seed)]) == [token_ids(prose(seed), 1)]


def test_sample_tokens_round_trip_in_order(spark, sample_dir):
    rows = sorted(
        collect_rows(
            read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    ids = [np.array(token_ids(text, 0), "<u4") for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(tokens), zlib.crc32(tokens))
        for (doc_id, _), start, tokens in zip(rows, starts, ids)
    ]
    assert sorted(collect_rows(stored_tokens(spark, sample_dir))) == expected


@pytest.mark.parametrize(
    ("name", "end_id", "id_bytes"),
    [("byte_bpe_50k.json", 0, 2), ("word_bpe_49k.json", 70_000, 4)],
)
def test_token_files_form_contiguous_memory_mappable_stream(
    scattered, tmp_path, name, end_id, id_bytes
):
    token_dir = tmp_path / "with space"
    texts = [*EDGE_CASE_TEXTS, prose(0, 200_000), *map(prose, range(100))]
    rows = [*[(None, "no id")] * 2, *enumerate(texts, -5), *[(2**63 - 1, "last")] * 3]
    docs_df = with_conflicting_columns(
        make_documents_df(scattered, rows[::-1]).repartition(4)
    )
    write_token_files(docs_df, str(token_dir), end_id, tokenizer_path(name))
    expected = [token_ids(text, end_id, name) for _, text in rows]

    parts = (
        scattered.read.parquet(str(token_dir / "manifest")).orderBy("part").collect()
    )
    assert len(parts) > 2 and {part.id_bytes for part in parts} == {id_bytes}
    stream = np.concatenate(
        [
            np.memmap(token_dir / f"{part.stem}.tokens", f"<u{id_bytes}", "r")
            for part in parts
        ]
    )
    end_offsets = np.concatenate(
        [
            np.memmap(token_dir / f"{part.stem}.offsets", "<u8", "r")[1:]
            + part.first_token
            for part in parts
        ]
    )
    assert [
        tokens.tolist() for tokens in np.split(stream, end_offsets[:-1].astype(int))
    ] == expected
    last_part = TokenPart.open(str(token_dir), parts[-1].stem, id_bytes)
    assert last_part.ids(1, 2).tolist() == expected[parts[-1].first_document + 1]

    # An orphan file left by a lost executor is not in the manifest, so it must be ignored.
    (token_dir / "000001-lost.tokens").write_bytes(b"\1\2\3")
    actual = collect_rows(read_token_files(scattered, str(token_dir)).orderBy("start"))
    assert [row[0] for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row[3], "<u4").tolist() for row in actual] == expected


def test_empty_input_commits_output_that_cannot_be_overwritten(spark, output_dir):
    write_token_files(make_documents_df(spark, []), output_dir, 0)
    assert collect_rows(read_token_files(spark, output_dir)) == []
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, ["more"]), output_dir, 0)


def test_invalid_utf8_bytes_are_replaced(spark, output_dir):
    write_token_files(
        spark.sql("SELECT 1 AS doc_id, CAST(x'61ff62' AS STRING) AS text"),
        output_dir,
        0,
    )
    assert np.frombuffer(
        read_token_files(spark, output_dir).first().ids, "<u4"
    ).tolist() == token_ids("a\ufffdb", 0)
