import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from ledgerloom.llm.arrays import flat
from ledgerloom.llm.byte_bpe import decoded, encode, load_ranks, pre_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "re", "'ll", " ", "  ", "\n", "\t", "word", "É", "7", "½", "!", "...", "\xa0", "　", "😀", "漢字", "\x1c",
         "\0", "<|endoftext|>", "ſ", "é", "\r\n"]


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def odd_texts(n):
    rng = random.Random(9)
    return ["", None, " ", "'", "'s", *("".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(n))]


def test_pre_tokens_follow_the_pattern():
    import regex

    texts = odd_texts(5000)
    data, offsets = flat(pa.array(texts))
    starts = np.append(pre_tokens(data, offsets), len(data))
    found = [data[a:b].tobytes().decode() for a, b in zip(starts, starts[1:])]
    assert found == [x for t in texts for x in regex.findall(PATTERN, t or "")]


def test_ids_equal_the_encoder_and_decode_to_the_text(documents, ranks):
    encoder = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*odd_texts(300), "long words " * 20000, "a" * 3000]
    docs = documents([*enumerate(texts), (0, ""), (None, "no id")]).withColumnRenamed("lang", "ids").withColumnRenamed("source", "block")
    found = encode(docs, ranks, name="tokens").withColumn("again", decoded("tokens", ranks)).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        assert row.tokens == encoder.encode_ordinary(row.text or "")
        assert bytes(row.again) == (row.text or "").encode()
    assert encode(documents([]), ranks).count() == 0
