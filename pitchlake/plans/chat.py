"""Prompts for the question-answering page, built from the chat log.

For every user turn the prompt holds the conversation so far, the current
turn included, as ``role: text`` lines, and then repeats the question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Labels of the two prompt parts: "previous context" and "current question".
CONTEXT_LABEL = "Ngữ cảnh trước đó:"
QUESTION_LABEL = "Câu hỏi hiện tại: "


def chat_prompts(turns: DataFrame, chunk: int = 64) -> DataFrame:
    """(conv_id, turn, prompt) for every user turn; exact copies of turns count once.

    The prompt text of a conversation of n turns is inherently quadratic in
    n, so a very long conversation must not be built by one task. Turns are
    cut into chunks of ``chunk`` consecutive turn numbers: each chunk's lines
    are joined once and sent to the later chunks of the conversation, which
    join what they get. Everything but the numbers of a conversation's chunks
    is dealt out by (conversation, chunk), so a long conversation is spread
    over many tasks. No pairs of turns are ever formed.
    """
    t = turns.distinct().select(
        "conv_id", "turn", "role", F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.floor(F.col("turn") / F.lit(chunk)).alias("chunk"),
    ).withColumn("line", F.concat(F.col("role"), F.lit(": "), F.col("text")))
    blocks = t.groupBy("conv_id", "chunk").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("turn", "line"))).getField("line"), "\n").alias("block")
    )
    keys = blocks.select("conv_id", "chunk")
    chunks = keys.groupBy("conv_id").agg(F.collect_list("chunk").alias("chunks"))
    later = keys.join(chunks, "conv_id").select(
        "conv_id", "chunk", F.explode(F.filter("chunks", lambda c: c > F.col("chunk"))).alias("later")
    )
    prefixes = blocks.join(later, ["conv_id", "chunk"]).select(
        "conv_id", F.col("later").alias("chunk"), F.struct(F.col("chunk").alias("at"), "block").alias("part")
    ).groupBy("conv_id", "chunk").agg(
        F.array_join(F.array_sort(F.collect_list("part")).getField("block"), "\n").alias("before")
    )
    upto = Window.partitionBy("conv_id", "chunk").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    within = t.select(
        "conv_id", "chunk", "turn", "role", "text",
        F.array_join(F.collect_list("line").over(upto), "\n").alias("running"),
    ).where(F.col("role") == F.lit("user"))
    return within.join(prefixes, ["conv_id", "chunk"], "left").select(
        "conv_id", "turn",
        F.concat(
            F.lit(CONTEXT_LABEL + "\n"), F.concat_ws("\n", F.col("before"), F.col("running")),
            F.lit("\n" + QUESTION_LABEL), F.col("text"),
        ).alias("prompt"),
    )


CHAT_PROMPTS_SQL = f"""WITH t AS (
  SELECT DISTINCT conv_id, turn, role, coalesce(text, '') AS text FROM chat_turns
)
SELECT u.conv_id, u.turn,
       '{CONTEXT_LABEL}' || chr(10)
       || string_agg(p.role || ': ' || p.text, chr(10) ORDER BY p.turn)
       || chr(10) || '{QUESTION_LABEL}' || u.text AS prompt
FROM t u JOIN t p ON p.conv_id = u.conv_id AND p.turn <= u.turn
WHERE u.role = 'user'
GROUP BY u.conv_id, u.turn, u.text"""
