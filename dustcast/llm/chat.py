"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it are the context,
and only the reply is under the loss mask.  Turns that follow the last reply (or a conversation
without replies) give one closing example in which nothing is trained, so the examples hold
every turn and can be read back.

Markers that separate turns start with ``<|``.  Text that looks like a control string of a common
chat template gets a backslash after its first character, which no tokenizer takes for a control
token and which ``unescape`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What follows the first character of <s>, </s>, <|...|>, [INST], [/INST], <<SYS>> and <</SYS>>,
# after any backslashes.
CONTROL_REST = r"\\*(?:\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(?={CONTROL_REST})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?={CONTROL_REST})", "$1")


def training_examples(turns: DataFrame) -> DataFrame:
    """Examples of ``turns`` (conv_id, turn, role, text): (conv_id, n_turns, text, loss_start,
    loss_end, closing).

    ``text`` holds the first ``n_turns`` turns; the loss mask covers its characters from
    ``loss_start`` up to, not including, ``loss_end``; ``closing`` marks the example that holds
    the whole conversation.  Rows go by turn, then role, then text; null turns come first, null
    roles and texts count as empty, repeated rows are turns of their own.  An empty table gives no
    examples; further columns are not read.  A conversation is held in memory as one text.
    """
    said = turns.select("conv_id", F.struct(
        "turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")).alias("said"))
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    ends = F.filter(F.sequence(F.lit(1), F.size("said")),
                    lambda i: (F.get("said", i - 1)["role"] == "assistant") | (i == F.size("said")))
    prefix = F.transform(F.slice("said", 1, F.col("n_turns")),
                         lambda x: F.concat(F.lit(TURN), x["role"], F.lit(BODY), x["text"], F.lit(END)))
    last = F.get("said", F.col("n_turns") - 1)
    trained = F.when(last["role"] == "assistant", F.length(last["text"])).otherwise(0)
    return (whole.select("conv_id", "said", F.explode(ends).alias("n_turns"))
            .select("conv_id", "n_turns", F.array_join(prefix, "").alias("text"), trained.alias("trained"),
                    (F.col("n_turns") == F.size("said")).alias("closing"))
            .withColumn("loss_end", F.length("text") - len(END))
            .select("conv_id", "n_turns", "text", (F.col("loss_end") - F.col("trained")).alias("loss_start"),
                    "loss_end", "closing"))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold once markers and escapes are taken out again:
    number of turns, digest of all turns, and length and digest of all trained text."""
    reply = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    plain = F.replace(F.replace(F.replace("text", F.lit(TURN), F.lit("")),
                                F.lit(BODY), F.lit("\n")), F.lit(END), F.lit("\n"))
    whole = F.struct(
        (F.size(F.split("text", r"<\|im_end\|>")) - 1).cast("long").alias("n_turns"),
        F.sha2(unescape(plain), 256).alias("turns_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
    per_conversation = (examples
                        .select("conv_id", F.struct("n_turns", reply.alias("reply")).alias("reply"),
                                F.when(F.col("closing"), whole).alias("whole"))
                        .groupBy("conv_id")
                        .agg(F.first("whole", ignorenulls=True).alias("whole"),
                             F.array_join(F.sort_array(F.collect_list("reply"))["reply"], "").alias("loss")))
    return per_conversation.select(
        "conv_id", "whole.n_turns", "whole.turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "whole.formatted_chars")
