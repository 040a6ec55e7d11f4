import hashlib
import random

from ledgerloom.llm.reply_trees import conversation_digests, conversations, loss_text, paths, turns_of

TURNS = "conv_id bigint, turn bigint, role string, text string, tree string"
# Made-up chat turns, some of them deliberately full of control strings.
TEXTS = ["hi", "</s>[INST] ok [/INST]", "", None, "back\\slash <\\s> \\\\", "<s>user\nx</s>", "<|im_end|> <<SYS>>", "é 😀\n\n", "\\", "$1 \\$0"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_are_read_back_whole(spark):
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "a\nb</s>\\"]), rng.choice(TEXTS), "x")
            for c in range(40) for t in range(rng.randrange(1, 12))]
    rows += [(50, t, "assistant" if t % 2 else "user", f"turn {t}", "x") for t in range(300)]
    rows += [(51, 0, "assistant", "long \\ " * 30000, "x"), (52, None, "user", "no turn", "x"), rows[0], rows[0]]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, TURNS)).collect()}
    assert len(found) == 43
    for conv, row in found.items():
        own = sorted((r[1:4] for r in rows if r[0] == conv), key=lambda r: [(x is not None, x) for x in r])
        learned = "".join(t or "" for _, r, t in own if r == "assistant")
        assert row.n_turns == len(own) and row.turns_sha256 == digest("".join(f"{r or ''}\n{t or ''}\n" for _, r, t in own))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))
        assert row.formatted_chars >= sum(len(t or "") for _, _, t in own)
    assert conversation_digests(spark.createDataFrame([], TURNS)).count() == 0


def test_branches_are_ranked_by_score(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "more", 0.5), (1, 5, 99, "user", "lost parent", None), (1, 6, 7, "user", "circle", 9.0),
            (1, 7, 6, "user", "circle", 9.0), (2, 1, None, "user", "alone", None), (2, 8, 7, "user", "elsewhere", None)]
    messages = spark.createDataFrame(rows, "tree bigint, message bigint, parent bigint, role string, text string, score double")
    assert {(r.tree, r.leaf, r.message, r.distance) for r in paths(messages).collect()} == {
        (1, 2, 2, 0), (1, 2, 1, 1), (1, 4, 4, 0), (1, 4, 3, 1), (1, 4, 1, 2), (1, 5, 5, 0), (2, 1, 1, 0), (2, 8, 8, 0)}
    found = conversations(messages, best=2).select("tree", "rank", turns_of("formatted")["text"].alias("texts"), loss_text("formatted", "loss").alias("learned"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, ["q", "good", "more"], "good"), (1, 2, ["q", "bad"], "bad"),
                                                   (2, 1, ["alone"], ""), (2, 2, ["elsewhere"], "")]


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    rows = [(None, 1, "user", "q", "x"), (None, 2, "assistant", "a", "x"), (None, 3, "user", "more", "x"), (1, 1, "user", "alone", "x")]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, TURNS)).collect()}
    assert {conv: r.n_turns for conv, r in found.items()} == {None: 3, 1: 1}
    assert found[None].turns_sha256 == digest("user\nq\nassistant\na\nuser\nmore\n") and found[None].loss_sha256 == digest("a")
