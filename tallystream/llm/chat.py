"""Chat conversations as training texts of limited length, with a mask of what to learn."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
# Strings that the template or common tokenizers give a meaning to, after their first character.
CONTROL = r"\|start\|>|\|message\|>|\|end\|>|\|endoftext\|>|\|im_start\|>|\|im_end\|>|/?s>|/?INST\]|/?SYS>>"
MARKS = 4  # tokens that the template adds to a turn

# Long conversations are split by turn number, so that no task needs all of one.
PART_BITS = 12  # 4,096 turns
LAST = 1 << 60  # the part of turns without a number


def escape(text: str | Column) -> Column:
    """``text`` with a tilde put into every control string: ``</s>`` becomes ``<~/s>``, that ``<~~/s>``."""
    return F.regexp_replace(text, F.lit(rf"([<\[])(~*)(?={CONTROL})"), F.lit("$1~$2"))


def unescape(text: str | Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, F.lit(rf"([<\[])~(~*)(?={CONTROL})"), F.lit("$1$2"))


def count_tokens(text: str | Column) -> Column:
    """An estimate of a text's tokens: up to five letters, up to three digits or one other sign each."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]{1,5}|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]"))


def _placed(turns: DataFrame, history: int) -> DataFrame:
    """Every turn in its part of the conversation (kind 1), and what parts need to know of earlier ones.

    The turns just before a part come with kind 0. Each part of a conversation that has several also
    gets a row of kind -1 with the system turn in force, if any.
    """
    turn = F.col("turn").cast("long")
    rows = turns.select(
        "conv_id", turn.alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.shiftright(turn, PART_BITS), F.lit(LAST)).alias("part"),
    )
    here = F.struct("part", F.lit(1).alias("kind"))
    following = F.struct((F.col("part") + 1).alias("part"), F.lit(0).alias("kind"))
    near_end = F.pmod("turn", F.lit(1 << PART_BITS)) >= (1 << PART_BITS) - history // MARKS
    placed = rows.select("conv_id", "turn", "role", "text", F.inline(F.when(near_end, F.array(here, following)).otherwise(F.array(here))))

    system = F.when(F.col("role") == "system", F.col("text"))
    parts = rows.groupBy("conv_id", "part").agg(F.max_by(system, F.when(system.isNotNull(), F.struct("turn", "text"))).alias("text"))
    of_conversation = Window.partitionBy("conv_id").orderBy("part")
    everywhere = of_conversation.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_force = parts.select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit("system").alias("role"),
        F.last("text", ignorenulls=True).over(of_conversation.rowsBetween(Window.unboundedPreceding, -1)).alias("text"),
        "part", F.lit(-1).alias("kind"), F.count("*").over(everywhere).alias("parts"),
    ).filter("parts > 1").drop("parts")
    return placed.unionByName(in_force)


def _assigned(placed: DataFrame, budget: int, history: int) -> DataFrame:
    """``placed`` with the window that each turn is new in, and those that repeat it (again).

    Turns of up to half the room share windows. A window takes those that begin within one step of the
    running sum of tokens, and a step is the room less the longest of them. Longer turns stand alone:
    each moves the number of the window on, before and after it.
    """
    order = Window.partitionBy("conv_id", "part").orderBy("kind", F.col("turn").asc_nulls_last(), "role", "text")
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    own, system = F.col("kind") == 1, (F.col("role") == "system") & F.col("text").isNotNull()

    sized = placed.withColumn("tokens", F.coalesce(count_tokens("text") + MARKS, F.lit(0)))
    taken = F.coalesce(F.max(F.when(system, F.col("tokens"))).over(everywhere), F.lit(0)) + history
    sized = sized.withColumn("room", F.greatest(budget - taken, F.lit(budget // 4)))
    sized = sized.withColumn("alone", own & (F.col("tokens") * 2 > F.col("room")))
    longest = F.coalesce(F.max(F.when(own & ~F.col("alone"), F.col("tokens"))).over(everywhere), F.lit(0))
    begin = F.coalesce(F.sum("tokens").over(before), F.lit(0))
    own_begin = F.coalesce(F.sum(F.when(own, F.col("tokens"))).over(before), F.lit(0))
    number = F.floor(own_begin / (F.col("room") - longest)) + 2 * F.count_if("alone").over(order) - F.col("alone").cast("int")
    windows = (
        sized.withColumn("begin", begin).withColumn("n", F.row_number().over(order))
        .withColumn("whole", F.min("kind").over(everywhere) >= 0).withColumn("window", F.when(own, number))
        .withColumn("opens", own & ~F.col("window").eqNullSafe(F.lag("window").over(order)))
        .withColumn("system", F.when(F.col("opens"), F.last(F.when(system, F.struct("text", "tokens")), ignorenulls=True).over(before)))
    )
    ahead = Window.partitionBy("conv_id", "part").orderBy("begin").rangeBetween(1, history)
    opened = F.collect_list(F.when(F.col("opens"), F.col("window"))).over(ahead)
    return windows.withColumn("again", F.when(F.col("role") != "system", opened))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Conversations as texts of at most about ``budget`` tokens, cut between turns.

    Running sums of the turns' tokens choose which turns a window adds. Before them it repeats the
    system turn in force and the turns just before, up to ``history`` tokens. Only new turns of the
    assistant are to be learned, so none is learned twice. A turn is written as
    ``<|start|>role<|message|>text<|end|>``, with control strings in roles and texts escaped.

    Columns: conv_id; part and window, which order the windows of a conversation; whole (the
    conversation lies in one part); text; tokens, by :func:`count_tokens`; new_at, where the new turns
    begin; targets, the stretches to learn as (start, length). Positions are code points from 0.

    A window exceeds the budget only if one of its turns has over an eighth of it. Needs conv_id,
    turn, role and text; other columns are ignored. Null roles and texts are empty. Turns without a
    number come last, without repeated history; turns of one number are ordered by role and text, and
    repeated rows stay. Rows without a conv_id form one conversation. An empty table gives no windows.
    """
    own = F.col("kind") == 1
    new = F.array(F.struct(F.col("window"), F.lit(True).alias("new")))
    none = F.array().cast("array<struct<window:bigint,new:boolean>>")
    repeats = F.transform("again", lambda w: F.struct(w.alias("window"), F.lit(False).alias("new")))
    role, text = escape("role"), escape("text")
    used = _assigned(_placed(turns, history), budget, history).select(
        "conv_id", "part", "whole", "n", "tokens", "system",
        _written(role, text).alias("text"),
        F.when(own & (F.col("role") == "assistant"), F.char_length(_written(role, F.lit(""))) - len(END)).alias("target_at"),
        F.char_length(text).alias("target_chars"),
        F.inline(F.concat(F.when(own, new).otherwise(none), F.coalesce(repeats, none))),
    )
    piece = F.struct("n", "text", F.char_length("text").alias("chars"), "new",
                     F.when(F.col("new"), F.col("target_at")).alias("target_at"), "target_chars")
    windows = used.groupBy("conv_id", "part", "window").agg(
        F.first("whole").alias("whole"), F.sum("tokens").alias("tokens"),
        F.array_sort(F.collect_list(piece)).alias("pieces"), F.first(F.when(F.col("new"), F.col("system")), ignorenulls=True).alias("system"),
    )
    system = F.coalesce(_written(F.lit("system"), escape("system.text")), F.lit(""))
    at = F.struct(F.char_length(system).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("targets"))

    def after(done: Column, piece: Column) -> Column:
        target = F.array(F.struct((done["at"] + piece["target_at"]).alias("start"), piece["target_chars"].alias("length")))
        targets = F.when(piece["target_at"].isNull(), done["targets"]).otherwise(F.concat(done["targets"], target))
        return F.struct((done["at"] + piece["chars"]).alias("at"), targets.alias("targets"))

    old = F.filter("pieces", lambda p: ~p["new"])
    return windows.select(
        "conv_id", "part", "window", "whole",
        F.concat(system, F.array_join("pieces.text", "")).alias("text"),
        (F.col("tokens") + F.coalesce("system.tokens", F.lit(0))).alias("tokens"),
        F.aggregate(old, F.char_length(system), lambda n, p: n + p["chars"]).alias("new_at"),
        F.aggregate("pieces", at, after)["targets"].alias("targets"),
    )


def _written(role: Column, text: Column) -> Column:
    """One turn by the template."""
    return F.concat(F.lit(START), role, F.lit(MESSAGE), text, F.lit(END))


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of all turns and of all learned text as they are found in its windows.

    Columns: conv_id, n_turns, turns_sha256 (role, line break, text and line break of each turn, in
    order), loss_chars and loss_sha256 (the targets, one after the other), formatted_chars. Equal digests
    of the conversations themselves prove that formatting lost, changed and repeated nothing.
    """
    added = F.substring("text", F.col("new_at") + 1, F.char_length("text"))
    plain = F.replace(F.replace(F.replace("added", F.lit(START), F.lit("")), F.lit(MESSAGE), F.lit("\n")), F.lit(END), F.lit("\n"))
    learned = F.transform("targets", lambda t: unescape(F.substring(F.col("text"), t["start"] + 1, t["length"])))
    found = windows.withColumn("added", added).select(
        "conv_id", "part", "window", "whole", unescape(plain).alias("turns"), F.array_join(learned, "").alias("learned"),
        F.regexp_count("added", F.lit(r"<\|start\|>")).cast("long").alias("n_turns"), F.char_length("text").alias("chars"),
    )

    def joined(order: str, text: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda p: p[text]), "")

    # Parts are put together where they are; only conversations of several parts send their text on.
    parts = found.groupBy("conv_id", "part").agg(
        F.first("whole").alias("whole"), joined("window", "turns").alias("turns"), joined("window", "learned").alias("learned"),
        F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("chars"),
    ).select(
        "conv_id", "part", "n_turns", "chars", F.char_length("learned").cast("long").alias("loss_chars"),
        *[F.when(F.col("whole"), F.sha2(c, 256)).alias(f"{c}_sha256") for c in ("turns", "learned")],
        *[F.when(~F.col("whole"), F.col(c)).alias(c) for c in ("turns", "learned")],
    )
    return parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.coalesce(F.max("turns_sha256"), F.sha2(joined("part", "turns"), 256)).alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        F.coalesce(F.max("learned_sha256"), F.sha2(joined("part", "learned"), 256)).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
