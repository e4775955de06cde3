"""Target shares of a mix, and conversations with typed parts and odd rows.  All turns are made up."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from adoptlens.llm import chat, mixing


def test_given_targets_are_met(spark):
    docs = spark.range(60_000).selectExpr(
        "id as doc_id", "repeat('word ', 5 + cast(id % 7 as int)) as text", "if(id % 3 = 0, 'web', 'book') as source",
        "if(id % 5 < 2, 'en', 'pt') as lang", "if(id % 4 = 0, 'law', null) as subject", "1 as mix", "2 as row")
    table = lambda margin, **shares: spark.createDataFrame(list(shares.items()), f"{margin} string, target double")
    targets = {"source": table("source", web=0.5, book=0.5), "lang": table("lang", en=0.3, pt=0.7), "topic": table("topic", law=0.4, unknown=0.6)}
    mixed = mixing.mix_sources(docs, share=0.3, targets=targets, topic=F.col("subject"))
    got = {(r.margin, r.value): r.share for r in mixing.expected_shares(mixed).collect()}
    for margin, wanted in targets.items():
        for value, share in wanted.collect():
            assert abs(got[margin, value] - share) < 0.01
    kept = mixed.where("mix.kept").agg(F.sum("mix.n_tokens")).first()[0] / mixed.agg(F.sum("mix.n_tokens")).first()[0]
    assert abs(kept - 0.3) < 0.01 and mixed.count() == 60_000


def test_turns_come_back_whatever_they_hold(spark):
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nb"), (2, 0, "two\nlines", "x"), (2, 1, "<\\n\n\\n<|", "[INST] \\ </s>"),
             (3, 0, None, None), (3, 0, "assistant", ""), (3, 0, "assistant", ""), (None, 5, "assistant", "long " * 50_000)]
    messages = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(messages.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))
    got = {r.conv_id: r for r in chat.chat_digest(chats).collect()}
    for conv in (1, 2, 3, None):
        own = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conv)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(learned))
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.chat_digest(chats.where("false")).count() == 0


def test_parts_become_placeholders_in_order(spark):
    parts = "array(named_struct('type', 'text', 'text', 'see ', 'ref', null, 'tokens', null), named_struct('type', 'Image', 'text', null, 'ref', 'a.png', 'tokens', 64), " \
            "named_struct('type', 'audio', 'text', null, 'ref', 'b.ogg', 'tokens', cast(null as int)))"
    row = chat.format_chats(spark.range(1).selectExpr("id as conv_id", "0L as turn", "'user' as role", f"{parts} as parts")).first()
    assert row.formatted == "<|im_start|>user\nsee <|image|><|audio|><|im_end|>\n"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 64, 0), ("audio", "b.ogg", 1, 0)]
