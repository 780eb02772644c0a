"""Chat transcripts as training text in windows of a token budget.

Turns are written as ``<|turn|>role<|text|>text<|end|>``. Where a role or text
holds one of these marks, a backslash breaks it, and backslashes are doubled, so
the text can be read back exactly.

A conversation over the budget is cut between turns, by prefix sums of turn
tokens. Every later window repeats the system turn and the last few turns before
it as context. The loss covers each assistant text once, where it is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
BUDGET = 4096
HISTORY = 512


def escaped(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"<(\|(?:turn|text|end)\|>)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def token_estimate(text: Column) -> Column:
    """Tokens as groups of up to four letters or digits, and other marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|[^\p{L}\p{N}\s]")) + 4


def _placed_turns(conversations: DataFrame, budget: int, history: int) -> DataFrame:
    """A row for each turn and window it appears in, repeats first in each window."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    turns = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = turns.withColumn("place", F.row_number().over(order)).withColumn("tokens", token_estimate(F.col("text")))
    by_place = Window.partitionBy("conv_id").orderBy("place")
    turns = turns.withColumn("sum", F.sum("tokens").over(by_place))
    turns = turns.withColumn("system", F.when((F.col("place") == 1) & (F.col("role") == "system"), F.col("tokens")).otherwise(0))
    turns = turns.withColumn("system", F.max("system").over(whole)).withColumn("total", F.max("sum").over(whole))
    # half the room for a span's sum and half for its first turn; a longer turn stands alone
    half = F.greatest(F.lit((budget - history) / 2) - F.col("system") / 2, F.lit(1.0))
    alone = (F.col("tokens") > half).cast("int")
    step = F.when(F.col("total") <= budget, 0).otherwise(F.floor(F.col("sum") / half))
    turns = turns.withColumn("alone", F.when(F.col("total") > budget, alone).otherwise(0)).withColumn("step", step)
    begins = F.coalesce(
        (F.col("step") != F.lag("step").over(by_place))
        | (F.col("alone") == 1)
        | (F.lag("alone").over(by_place) == 1),
        F.lit(True),
    )
    turns = turns.withColumn("window", F.sum(begins.cast("int")).over(by_place)).withColumn("windows", F.max("window").over(whole))
    ends = F.max("sum").over(Window.partitionBy("conv_id", "window"))
    recent = (ends - F.col("sum") + F.col("tokens") <= history) & (F.col("window") < F.col("windows"))
    is_system = (F.col("place") == 1) & (F.col("system") > 0)
    later = F.when(
        F.col("window") < F.col("windows"),
        F.when(is_system, F.sequence(F.col("window") + 1, F.col("windows"))).when(recent, F.array(F.col("window") + 1)),
    )
    turns = turns.withColumn("later", later)  # a generator cannot hold a window function
    own = turns.select("conv_id", "place", "role", "text", "window", F.lit(True).alias("new"))
    again = turns.select("conv_id", "place", "role", "text", F.explode("later").alias("window"), F.lit(False).alias("new"))
    return own.unionByName(again)


def formatted(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of ``conversations(conv_id, turn, role, text)``: ``conv_id, window,
    content, repeated, loss``. ``repeated`` counts the leading turns that are
    repeats, and ``loss`` lists the begin (from 1) and length of each span of
    ``content`` to learn.

    Turns go by ``turn``, NULL first, then role and text; repeated rows are turns
    of their own. A NULL role or text is empty, other columns are ignored. A turn
    over the budget gets a window of its own and is not cut.
    """
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    rows = _placed_turns(conversations, budget, history).select("conv_id", "window", "place", "role", "new", head.alias("head"), escaped(F.col("text")).alias("body"))
    rows = rows.withColumn("written", F.concat("head", "body", F.lit(END)))
    order = Window.partitionBy("conv_id", "window").orderBy("place")
    end = F.sum(F.length("written")).over(order)
    begin = end - F.length("written") + F.length("head") + 1
    rows = rows.withColumn("span", F.when(F.col("new") & (F.col("role") == "assistant"), F.struct(begin.alias("begin"), F.length("body").alias("length"))))
    windows = rows.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "written"))).alias("turns"),
        F.sum((~F.col("new")).cast("int")).alias("repeated"),
        F.array_sort(F.collect_list("span")).alias("loss"),
    )
    return windows.select("conv_id", "window", F.array_join("turns.written", "").alias("content"), "repeated", "loss")


def read_turns(content: Column, repeated: Column) -> Column:
    """The new turns of a window as an array of ``(role, text)``."""
    parts = F.split(content, r"<\|turn\|>")
    turn = lambda t: F.struct(
        unescaped(F.substring_index(t, TEXT, 1)).alias("role"),
        unescaped(F.regexp_extract(t, r"(?s)<\|text\|>(.*)<\|end\|>", 1)).alias("text"),
    )
    return F.transform(F.slice(parts, repeated + 2, F.size(parts)), turn)


def read_loss(content: Column, loss: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    return F.transform(loss, lambda s: unescaped(F.substring(content, s["begin"], s["length"])))


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, counts and checksums of its turns and of the text to
    learn, parsed from the formatted text: ``conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256, formatted_chars, n_windows``."""
    turns = read_turns(F.col("content"), F.col("repeated"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = windows.select("conv_id", "window", F.length("content").alias("chars"), turns.alias("turns"), F.array_join(read_loss(F.col("content"), F.col("loss")), "").alias("learned"))
    read = read.select("conv_id", "chars", F.size("turns").alias("n"), F.struct("window", lines.alias("lines"), "learned").alias("w"))
    joined = read.groupBy("conv_id").agg(F.sum("n").cast("long").alias("n_turns"), F.sum("chars").cast("long").alias("formatted_chars"), F.array_sort(F.collect_list("w")).alias("w"))
    lines, learned = F.array_join("w.lines", ""), F.array_join("w.learned", "")
    return joined.select(
        "conv_id",
        "n_turns",
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("w").alias("n_windows"),
    )
