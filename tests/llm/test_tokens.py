"""Token ids, decoded bytes and counts against the tokenizer libraries themselves."""

import os
import random
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from sylva.llm import byte_bpe, token_counts

FOLDER = Path(os.environ["TOKENIZER_DIR"])
RANKS = (FOLDER / "byte_bpe_multi_50k.tiktoken").read_bytes()
DEFINITION = (FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8")

#: Made up to hit the edges of the split pattern: odd white space, contractions, joined scripts.
PIECES = ["don't", "we'll", "x1y2", "été", "日本語", " ", "\x1c", "\x85", "\xa0", "  ", "\n\n", "\t", " ", "!?", "🙂", "́", "word", "'s", "9", "᠎", "<|endoftext|>"]


def texts() -> list[str | None]:
    rng = random.Random(5)
    made = ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    return [None, "", " ", "\n" * 40, "a", *made, made[0], "".join(rng.choice(PIECES) for _ in range(60_000)), "b" * 150_000]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts())], "id int, text string, n_tokens int").repartition(3)


def test_ids_equal_the_library_and_decode_to_the_text(table):
    library = byte_bpe._encodings(RANKS)[0]
    coded = table.select("id", "text", byte_bpe.encode("text", RANKS).alias("ids"))
    rows = coded.select("*", byte_bpe.decode("ids", RANKS).alias("raw")).collect()
    assert len(rows) == table.count()
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.raw) == (r.text or "").encode()


@pytest.mark.parametrize("after", ["", "word", "\nx"])
def test_very_long_white_space_is_one_match_up_to_the_next_word(after):
    library: tiktoken.Encoding = byte_bpe._encodings(RANKS)[0]
    short = "a" + " " * 1500 + after
    assert byte_bpe.encode_one(short, RANKS).tolist() == library.encode_ordinary(short)
    longest = "a" + " " * 2_000_000 + after
    assert library.decode_bytes(byte_bpe.encode_one(longest, RANKS).tolist()) == longest.encode()


def test_counts_equal_the_library(table):
    library = Tokenizer.from_str(DEFINITION)
    rows = table.select("text", token_counts.token_counts(table, "text", DEFINITION).alias("n")).collect()
    assert len(rows) == table.count()
    for r in rows:
        assert r.n == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_an_empty_table_has_no_counts(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(token_counts.token_counts(empty, "text", DEFINITION)).collect() == []
    assert empty.select(byte_bpe.encode("text", RANKS)).collect() == []


def test_a_tokenizer_that_merges_across_words_is_refused(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.token_counts(spark.createDataFrame([], "text string"), "text", '{"pre_tokenizer": {"type": "Whitespace"}}')
