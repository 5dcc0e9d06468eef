"""Conversations must survive rendering and parsing. All turns are made up."""

import hashlib
import random

from wordloom.llm.chat import conversation_digests, format_conversations, joined

SCHEMA = "conv_id long, turn long, role string, text string, segments string"
PIECES = ["<|im_start|>", "<|im_end|>", "\n", "<", "|", "\\", ">", "<\\|", "assistant", " ", "é", "<|im_end|>\n<|im_start|>user\n", "$1"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_of_hostile_texts(spark):
    rng = random.Random(4)
    text = lambda: "".join(rng.choice(PIECES) for _ in range(rng.randrange(9)))
    roles = ["user", "assistant", "system", "tool\n<|im_end|>", "", None, "a b%20+"]
    convs = {c: [(rng.choice(roles), rng.choice([text(), None, "plain"])) for _ in range(rng.randrange(1, 7))] for c in range(150)}
    convs[150] = [("assistant", "long " * 200_000)]
    rows = [(c, i, role, body, "x") for c, turns in convs.items() for i, (role, body) in enumerate(turns)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in conversation_digests(format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got.keys() == convs.keys()
    for c, turns in convs.items():
        turns = [(role or "", body or "") for role, body in turns]
        learned = "".join(body for role, body in turns if role == "assistant")
        r = got[c]
        assert r.exact and r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{role}\n{body}\n" for role, body in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_harmless_text_is_written_as_it_is(spark):
    rows = [(1, 0, "user", "a < b | c", None), (1, 1, "assistant", "yes", None), (None, 0, None, None, None)]
    df = format_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: r.text for r in df.select("conv_id", joined(df.segments).alias("text")).collect()}
    assert got[1] == "<|im_start|>user\na < b | c<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
    assert got[None] == "<|im_start|>\n<|im_end|>\n"


def test_empty_table(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
