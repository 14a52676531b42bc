"""Training examples from conversations by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply is trained on.  The template marks each turn's start,
role and end.  Control strings that occur inside a text are escaped with a
backslash, so that a text can neither forge a turn nor lose a character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>\n"

#: What may not occur in a text as it is: the template's marks and other common ones, `<|...|>`, `<s>`, `</s>`,
#: `<<SYS>>`, `<</SYS>>`, `[INST]` and `[/INST]`.  A backslash goes behind the opening bracket.
_CONTROL = r"(?=\||/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, escaped or not."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples of every conversation: (conv_id, example, prompt, completion).

    `turns` has conv_id, turn, role and text.  `example` counts the conversation's
    examples from 0.  An example's text is prompt and completion, one after the
    other, and only the completion is trained on: the escaped reply and the mark
    of its end.  Turns behind the last reply make up a last example with a null
    completion, so that the output holds the whole conversation.  Turns are
    ordered by number, role and text, nulls first; repeated rows are turns of
    their own.  A null text is empty, and so is a null role.
    """
    role = F.coalesce("role", F.lit(""))
    text = escape(F.coalesce("text", F.lit("")))
    opening = F.concat(F.lit(TURN), F.url_encode(role), F.lit("\n"))
    turn = F.struct("turn", role.alias("role"), opening.alias("opening"), text.alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda k: F.element_at("turns", k).role == "assistant")
    open_end = F.element_at("turns", -1).role != "assistant"
    ends = F.when(open_end, F.concat(replies, F.array(F.size("turns") + 1))).otherwise(replies)
    examples = whole.select("conv_id", "turns", F.posexplode(ends).alias("example", "reply"))
    context = F.transform(F.slice("turns", F.lit(1), F.col("reply") - 1), lambda x: F.concat(x.opening, x.text, F.lit(END)))
    reply = F.try_element_at("turns", F.col("reply"))
    return examples.select(
        "conv_id",
        "example",
        F.concat(F.array_join(context, ""), F.coalesce(reply.opening, F.lit(""))).alias("prompt"),
        F.concat(reply.text, F.lit(END)).alias("completion"),
    )


def summarize_examples(examples: DataFrame) -> DataFrame:
    """What the examples hold, read back from their texts, one row per conversation.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars): the number of turns, a digest of role, line feed, text and
    line feed of each, the length and digest of all replies that are trained on,
    unescaped and without marks, and the length of all examples.
    """
    whole = F.concat("prompt", F.coalesce("completion", F.lit("")))
    trained = unescape(F.regexp_replace("completion", r"<\|im_end\|>\n$", ""))
    last = F.max_by("text", "example")
    found = (
        examples.withColumn("text", whole)
        .groupBy("conv_id")
        .agg(
            last.alias("text"),
            F.array_sort(F.collect_list(F.when(F.col("completion").isNotNull(), F.struct("example", trained.alias("reply"))))).alias("replies"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    body = lambda x: F.substring(x, F.lit(len(TURN) + 1), F.length(x))
    turns = F.transform(F.slice(F.split("text", r"<\|im_end\|>\n"), 1, F.size(F.split("text", r"<\|im_end\|>\n")) - 1), body)
    plain = F.transform(
        "turns",
        lambda x: F.concat(
            F.url_decode(F.substring_index(x, "\n", 1)), F.lit("\n"), unescape(F.substring(x, F.locate("\n", x) + 1, F.length(x))), F.lit("\n")
        ),
    )
    replies = F.array_join(F.transform("replies", lambda x: x.reply), "")
    return found.withColumn("turns", turns).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(plain, ""), 256).alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"),
        F.sha2(replies, 256).alias("loss_sha256"),
        "formatted_chars",
    )
