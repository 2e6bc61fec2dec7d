"""Format conversations as training texts of limited length with a loss mask.

Long conversations become several windows. Prefix sums of the turns' tokens choose
which turns each window adds. A window starts with the system turn and repeats some
of the turns before its own as context. Every assistant turn is a target in exactly
one window: where it is repeated, the loss mask leaves it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ESCAPE = "␛"
# Strings that control common chat templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings, so that none is left in a text."""
    return F.regexp_replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "0")), CONTROL, f"$0{ESCAPE}1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(F.replace(text, F.lit(ESCAPE + "1"), F.lit("")), F.lit(ESCAPE + "0"), F.lit(ESCAPE))


def format_windows(turns: DataFrame, max_tokens: int = 8192, max_history: int = 2048, tokens: str | None = None) -> DataFrame:
    """One row for each window: ``conv_id``, ``window``, ``text``, ``loss`` and ``n_repeated``.

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``; other columns are not read but
    ``tokens``: the column that holds the tokens of each turn with its marks, where they
    were counted (null is none). By default a turn has as many as its formatted text has
    bytes: no byte-level tokenizer makes more of it, whatever its script.
    Turns go by number (null last), those with equal numbers by role and text; rows
    that repeat are turns of their own; a null role or text is empty. ``loss``: start
    and end of each target in ``text``, in characters. ``n_repeated``: how many turns
    at its start the window repeats. Windows stay within ``max_tokens``, except that no
    turn is ever cut: one too long gets a window of its own, with the system turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    whole = Window.partitionBy("conv_id")
    by_place = whole.orderBy("place")
    counted = F.coalesce(F.col(tokens).cast("long"), F.lit(0)) if tokens else F.lit(None).cast("long")
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ESCAPE + "2")), F.lit("\n"))
    placed = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), counted.alias("counted"))
        .withColumn("place", F.row_number().over(in_order))
        .withColumns(
            {
                "system": (F.col("place") == 1) & (F.col("role") == "system"),
                "head": head,
                "body": escape(F.col("text")),
            }
        )
        .withColumn("tokens", F.coalesce("counted", F.octet_length("head") + F.octet_length("body") + len(END) + 1))
        .drop("text", "counted")
    )
    # A window has room for half its budget in whole turns that begin there, and for the last one's end.
    spent = F.when(F.col("system"), 0).otherwise(F.col("tokens"))
    measured = (
        placed.withColumn("spent", spent)
        .withColumn("room", F.greatest(F.lit(2), max_tokens - F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(whole)))
        .withColumn("cell", F.floor((F.sum("spent").over(by_place) - F.col("spent")) * 2 / F.col("room")))
        .withColumn("long", F.col("spent") * 2 > F.col("room"))
    )
    before = [F.lag(c).over(by_place) for c in ("cell", "long", "system")]
    opens = before[0].isNull() | (~before[2] & ((before[0] != F.col("cell")) | before[1] | F.col("long")))
    spans = measured.withColumn("span", F.sum(opens.cast("int")).over(by_place))
    following = F.sum("spent").over(whole.orderBy("span").rangeBetween(1, 1))
    to_end = F.sum("spent").over(Window.partitionBy("conv_id", "span").orderBy(F.desc("place")))
    repeats = following.isNotNull() & (to_end <= F.least(F.lit(max_history), F.col("room") - following))
    last = F.when(F.col("system"), F.max("span").over(whole)).when(repeats, F.col("span") + 1).otherwise(F.col("span"))
    shown = spans.withColumn("last", last).withColumn("window", F.explode(F.sequence("span", "last")))
    piece = F.concat("head", "body", F.lit(END + "\n"))
    ahead = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("piece")).over(ahead), F.lit(0)) + F.char_length("head")
    target = (F.col("window") == F.col("span")) & (F.col("role") == "assistant")
    pieces = shown.withColumn("piece", piece).withColumn("start", start)
    mask = F.when(target, F.struct(F.col("start"), (F.col("start") + F.char_length("body")).alias("end")))
    parts = F.array_sort(F.collect_list(F.struct("place", "piece", mask.alias("mask"))))
    return (
        pieces.groupBy("conv_id", "window")
        .agg(parts.alias("parts"), F.count_if(F.col("window") > F.col("span")).alias("n_repeated"))
        .select(
            "conv_id",
            "window",
            F.array_join(F.transform("parts", lambda p: p["piece"]), "").alias("text"),
            F.filter(F.transform("parts", lambda p: p["mask"]), lambda m: m.isNotNull()).alias("loss"),
            "n_repeated",
        )
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Turn formatted windows back into conversations.

    Returns for each ``conv_id`` its ``turns`` (role and text, each once, in order),
    ``targets`` (the texts under the loss mask) and ``formatted_chars``.
    """

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.char_length(head) + 2, F.char_length(part) - F.char_length(head) - len(END) - 2)
        name = unescape(F.replace(head, F.lit(ESCAPE + "2"), F.lit("\n")))
        return F.struct(name.alias("role"), unescape(body).alias("text"))

    parts = F.split("text", r"<\|im_start\|>")
    new = F.slice(parts, F.col("n_repeated").cast("int") + 2, F.size(parts))
    target = F.transform(
        "loss", lambda m: unescape(F.substring(F.col("text"), (m["start"] + 1).cast("int"), (m["end"] - m["start"]).cast("int")))
    )
    read = windows.select(
        "conv_id", "window", F.transform(new, turn).alias("turns"), target.alias("targets"), F.char_length("text").alias("chars")
    )
    ordered = F.array_sort(F.collect_list(F.struct("window", "turns", "targets")))
    return (
        read.groupBy("conv_id")
        .agg(ordered.alias("windows"), F.sum("chars").alias("formatted_chars"))
        .select(
            "conv_id",
            F.flatten(F.transform("windows", lambda w: w["turns"])).alias("turns"),
            F.flatten(F.transform("windows", lambda w: w["targets"])).alias("targets"),
            "formatted_chars",
        )
    )


def conversation_digests(turns: DataFrame, **options) -> DataFrame:
    """Checksums of what the formatted windows of each conversation hold, read back from them.

    Takes the options of :func:`format_windows`.
    """
    read = read_windows(format_windows(turns, **options))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("targets", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
