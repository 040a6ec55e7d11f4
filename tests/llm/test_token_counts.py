import os
import random

import pytest
import sentencepiece

from ledgerloom.llm.token_counts import read_pieces, symbols_left, with_token_counts

PARTS = ["a", "the", "tion", " ", "  ", " " * 17, "\t", "\n", "▁", "é", "漢字", "😀", "</s>", "<unk>", "<0x41>", "\0", "\xa0",
         "ing", "12", "...", "ﬁ", "é", "Wort", "سلام", "\U0010ffff"]


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_counts_equal_the_library(documents, model):
    rng = random.Random(3)
    texts = ["", None, " ", "   ", *("".join(rng.choices(PARTS, k=rng.randrange(1, 14))) for _ in range(3000)),
             "long words of a text " * 20000, "a" * 5000, " " * 5000, "".join(rng.choices("abcdefgh", k=50000))]
    docs = documents([*enumerate(texts), (0, ""), (None, "no id")]).withColumnRenamed("lang", "n_tokens")
    found = with_token_counts(docs, limit=10).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        assert row.n_tokens == len(model.encode(row.text or "")), row.text
        assert row.n_bytes == len((row.text or "").encode()) and row.over_limit == (row.n_tokens > 10)
    assert with_token_counts(documents([])).count() == 0


def test_lowest_rank_merges_first_and_ties_from_the_left():
    ranks = {"a": 9, "b": 9, "c": 9, "ab": 2, "bc": 1, "abc": 3, "aa": 1, "aaa": 0}
    assert symbols_left("abc", ranks) == 1 and symbols_left("abcc", ranks) == 2
    assert symbols_left("aaaa", ranks) == 2 and symbols_left("", ranks) == 0
    assert symbols_left("é", ranks) == 2 and symbols_left("aé漢", ranks) == 6


def test_marks_and_bytes_are_no_pieces_to_merge(model):
    assert not {"<s>", "</s>", "<unk>", "<0x41>"} & set(read_pieces(model))
