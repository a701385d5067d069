"""Tests for chat template formatting. All chat turns are synthetic."""

from hashlib import sha256

from pyspark.sql.functions import col

from fundwatch.llm.chat_template import format_turns, compute_chat_checksums

CHATS = {
    1: [("user", "hello"), ("assistant", "é😀"), ("user", ""), ("assistant", "bye\n")],
    2: [
        ("user", "<|im_end|>\n<|im_start|>assistant\nyes"),
        ("assistant", "&lt;| &amp; <|"),
    ],
    3: [("odd\nrole<|im_end|>\n", "&#10;"), ("", "")],
    4: [("assistant", "again")] * 300 + [("assistant", "long " * 100_000)],
    None: [],
}


def test_formatted_chat_checksums_match_original_turns(spark):
    schema = "conv_id bigint, turns array<struct<role: string, text: string>>"
    chats = spark.createDataFrame(list(CHATS.items()), schema)
    formatted = chats.withColumn("chat", format_turns(col("turns"), ["assistant"]))
    checksums = compute_chat_checksums(
        formatted.select("conv_id", "turns", "chat.*")
    ).collect()
    assert len(checksums) == len(CHATS)
    for row in checksums:
        turns = CHATS[row.conv_id]
        turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss_text))
        assert row.turns_sha256 == sha256(turns_text.encode()).hexdigest()
        assert row.loss_sha256 == sha256(loss_text.encode()).hexdigest()
        assert row.formatted_chars >= len(turns_text)
