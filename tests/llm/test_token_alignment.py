import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from ledgerloom.llm import token_alignment
from ledgerloom.llm.token_alignment import align, byte_characters, parts, with_pair_counts

PARTS = ["a", "the", "tion", " ", "  ", "\t", "\n", "é", "漢字", "😀", "</s>", "<|endoftext|>", "\0", "\xa0", "\x1c", "ing", "12",
         "...", "Wort", "سلام", " of", "'s"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    at, found = 0, []
    for k, token in tokens:
        found.append((k, at, at + len(token)))
        at += len(token)
    return found


def brute_force(texts, files):
    """Compares all tokens of a text with each other."""
    a, b = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    table = byte_characters()
    rows = []
    for text in texts:
        text = text or ""
        one = [(k, bytes(table[c] for c in a.id_to_token(k))) for k in a.encode(" " + text, add_special_tokens=False).ids]
        two = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode())
               for k in b.encode(text)]
        whole = (" " + text).encode()
        if not text or not all(b"".join(t for _, t in side) == whole for side in (one, two)):
            one = two = []
        one, two = spans(one), spans(two)
        links = [(x, y) for x, p, q in one for y, r, s in two if max(p, r) < min(q, s)]
        groups, start = [], 0
        for end in sorted({q for _, _, q in one} & {s for _, _, s in two}):
            groups.append("|".join(",".join(str(k) for k, p, q in side if start <= p and q <= end) for side in (one, two)))
            start = end
        rows.append([len(one), len(two), len(groups), links, ";".join(groups)])
    held = Counter(pair for row in rows for pair in set(row[3]))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    return [(n_a, n_b, n, len(links), groups, sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links))
            for n_a, n_b, n, links, groups in rows]


def test_alignment_equals_comparing_all_tokens(documents, files, monkeypatch):
    rng = random.Random(5)
    texts = ["", None, " ", "▁", "a▁b", "  two  blanks ", "a" + " " * 3000 + "\n" * 2000 + "b", *("".join(rng.choices(PARTS, k=rng.randrange(1, 14))) for _ in range(400)), "the"]
    expected = brute_force([*texts, "the"], files)
    docs = documents([*enumerate(texts), (None, "the")]).withColumnRenamed("lang", "pairs").withColumnRenamed("source", "block")
    found = with_pair_counts(align(docs.repartition(3), *files, name="tokens"), "tokens", "seen").collect()
    assert len(found) == len(expected)
    for row in found:
        t = row.tokens
        assert (t.n_a, t.n_b, t.n_groups, t.n_links, t.groups, *row.seen) == expected[len(texts) if row.doc_id is None else row.doc_id]
    assert with_pair_counts(align(documents([]), *files)).count() == 0


def test_long_texts_are_tokenized_in_parts(documents, files):
    words = ["over", "the", "lazy  dog's", "\n", "über", "x" * 50]
    text = " ".join(random.Random(2).choices(words, k=200000))
    assert len(list(parts(text))) > 3 and " ".join(parts(text)) == text
    row = align(documents([(1, text)]), *files).select("alignment.*").first()
    a, b = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    groups = [group.split("|") for group in row.groups.split(";")]
    assert [int(x) for group in groups for x in group[0].split(",")] == a.encode(" " + text, add_special_tokens=False).ids
    assert [int(x) for group in groups for x in group[1].split(",")] == b.encode(text)


def test_query_counts_over_all_documents(spark, sf0001, files):
    found = token_alignment.documents_token_alignment(spark, sf0001).toPandas().set_index("doc_id")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where(F.length("text") < 10**5).toPandas()
    assert len(found) == len(docs)
    few = docs.sort_values("doc_id").head(3)
    assert found.loc[few["doc_id"], "n_groups"].tolist() == [row[2] for row in brute_force(few["text"], files)]
