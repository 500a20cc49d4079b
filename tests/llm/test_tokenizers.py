"""Test BPE encoding and unigram token counts against the reference libraries."""

import base64
import random
import struct
from hashlib import sha256

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers

from spokehouse.llm import bpe, queries
from spokehouse.llm.tasks import BoundedCache
from spokehouse.llm.unigram import SPACE_MARK, UnigramModel, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_prose, with_edge_case_rows
from tests.support import assert_same_rows, connect_duckdb, get_physical_plan, make_df

SPECIAL_TEXTS = [
    "<|endoftext|>",
    "a <|endoftext|> b<|endoftext|><|endoftext|>  \n<|endoftext",
    "<s> <0x41> ▁x <unk>",
]


@pytest.fixture(scope="module")
def library(tokenizers) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizers / "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def model(tokenizers) -> bpe.BytePairModel:
    return queries.load_training_tokenizer(str(tokenizers))


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def make_random_strings(alphabet: str, count: int, longest: int = 40) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_encoding_matches_reference_on_random_strings(model, library):
    encode = model.encoder()
    for text in make_random_strings(
        "aaeehlrstv''   \n\n\t\r\x1c\x85\xa0019²é日.!=-🙂\N{COMBINING ACUTE ACCENT}",
        5000,
    ):
        assert encode(text) == pack_token_ids(
            library.encode(text, add_special_tokens=False).ids
        ), text


def test_unicode_character_classes_match_reference(model, library):
    code_points = [cp for cp in range(0x32400) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points[i : i + 500])
        for i in range(0, len(code_points), 500)
    ]
    encode = model.encoder()
    assert [encode(text) for text in texts] == [
        pack_token_ids(encoded.ids) for encoded in library.encode_batch(texts)
    ]


def test_rank_file_encoding_matches_tiktoken(tokenizers, sample_texts):
    path = tokenizers / "byte_bpe_multi_50k.tiktoken"
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    reference = tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    encode = bpe.BytePairModel.load(str(path)).encoder()
    for text in [*sample_texts[:40], *EDGE_CASE_TEXTS[1:], *SPECIAL_TEXTS]:
        assert encode(text) == pack_token_ids(reference.encode_ordinary(text))


def test_load_rejects_non_byte_level_tokenizer(tokenizers):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairModel.load(str(tokenizers / "word_bpe_49k.json"))


def test_encode_decode_round_trips_documents(spark, model, library, sample_texts):
    rows = with_edge_case_rows(
        [*sample_texts[:20], *SPECIAL_TEXTS, make_prose(5000, "long"), "x" * 100_000]
    )
    result_df = bpe.decode(bpe.encode(documents(spark, rows), model), model)

    actual = [
        (row.doc_id, tuple(row.token_ids), row.n_tokens, row.decoded_text, row.key)
        for row in result_df.collect()
    ]
    expected_ids = [
        tuple(library.encode(text or "", add_special_tokens=False).ids)
        for _, text in rows
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, ids, len(ids), text or "", "clash")
            for (doc_id, text), ids in zip(rows, expected_ids)
        ],
    )


def test_decoding_arbitrary_ids_matches_reference(spark, model, library):
    rng = random.Random(1)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(size)]
        for size in range(60)
    ]
    df = make_df(spark, "token_ids array<int>", zip([*id_lists, None, [None, -1, 64]]))
    decoded = [row.decoded_text for row in bpe.decode(df, model).collect()]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]


def test_round_trip_query_returns_digests_without_shuffle(spark, data, library):
    result_df = queries.bpe_round_trip(spark, str(data / "sf0.001"))
    expected = []
    for doc_id, text in (
        connect_duckdb(data / "sf0.001")
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(pack_token_ids(ids)).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(result_df, expected)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 2
    assert "Exchange" not in get_physical_plan(result_df)


def test_cache_respects_capacity_and_max_key_length():
    cache = BoundedCache(len, capacity=10, longest=3)
    assert [cache[str(number)] for number in range(2000)] == [
        len(str(number)) for number in range(2000)
    ]
    assert len(cache) <= 10 and all(len(key) <= 3 for key in cache)


def build_reference_unigram_tokenizer(model: UnigramModel) -> Tokenizer:
    fallback_pieces = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256) if model.byte_fallback),
    ]
    pieces = [*((piece, 0.0) for piece in fallback_pieces), *model.scores.items()]
    tokenizer = Tokenizer(
        models.Unigram(pieces, unk_id=0, byte_fallback=model.byte_fallback)
    )
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend(SPACE_MARK), normalizers.Replace(" ", SPACE_MARK)]
    )
    return tokenizer


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("inner_letters", ["abé", f"abé{SPACE_MARK}"])
def test_tie_breaking_and_unknown_characters_match_reference(
    byte_fallback, inner_letters
):
    rng = random.Random(2)
    for _ in range(30):
        pieces = [
            rng.choice(f"ab{SPACE_MARK}") + "".join(rng.choices(inner_letters, k=n % 4))
            for n in range(40)
        ]
        model = UnigramModel(
            {piece: -float(len(piece) + rng.randint(0, 1)) for piece in pieces},
            byte_fallback,
        )
        count = model.counter()
        reference = build_reference_unigram_tokenizer(model)
        for text in make_random_strings("aaabbb  é日", 200, longest=14):
            assert count(text) == len(reference.encode(text).ids), (text, model)


def test_score_ties_prefer_longest_last_piece():
    scores = {
        SPACE_MARK: -1.0,
        "a": -1.0,
        "b": -1.0,
        "cde": -3.0,
        "abcd": -4.0,
        "e": -1.0,
    }
    assert UnigramModel(scores).counter()("abcde") == len([SPACE_MARK, "a", "b", "cde"])


def test_token_counts_match_reference_on_public_vocabulary(
    spark, tokenizers, sample_texts
):
    model = UnigramModel.load(str(tokenizers / "piece_bpe_32k.model"))
    rows = with_edge_case_rows([*sample_texts, make_prose(5000, "long")])
    reference = build_reference_unigram_tokenizer(model)
    counts_df = count_tokens(documents(spark, rows), model).select("doc_id", "n_tokens")
    assert_same_rows(
        counts_df,
        [(doc_id, len(reference.encode(text or "").ids)) for doc_id, text in rows],
    )


def test_token_counts_query_matches_reference_and_approximates_sentencepiece(
    spark, data, tokenizers
):
    model_path = str(tokenizers / "piece_bpe_32k.model")
    input_dir = str(data / "sf0.001")
    reference = build_reference_unigram_tokenizer(
        UnigramModel.load(model_path).with_zipf_scores()
    )
    sp_processor = SentencePieceProcessor(model_file=model_path)
    texts = dict(
        connect_duckdb(input_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    counts = dict(queries.token_counts(spark, input_dir).collect())

    assert counts == {
        doc_id: len(reference.encode(text).ids) for doc_id, text in texts.items()
    }
    assert sum(counts.values()) == pytest.approx(
        sum(len(sp_processor.encode(text)) for text in texts.values()), rel=0.03
    )
