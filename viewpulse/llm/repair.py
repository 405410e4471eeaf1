"""Repairing the turn structure of conversations.

A sound conversation is nothing, or an optional system turn and then pairs of a
user's and an assistant's turn. Turns that are blank or repeated must go; turns
may also be deleted, given another role, or inserted, each at a price. The repair
is a generalised LR parse (Tomita, 1986) that follows all edits at once: the role
grammar leaves four stack tops, and stacks with equal tops are merged into the one
that is cheapest and, among those, has the least edit string.

A conversation is cut into pieces of at most ``PIECE`` turns. Each piece is parsed
from every stack top on its own, and the results are then chained, so that no task
parses a very long conversation alone.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.workspace import new_folder

#: Bits of the number of turns in a piece.
PIECE_BITS = 12
#: The stack tops, as what was last shifted or reduced, and where each role's initial leads from there.
START, SYSTEM, USER, PAIR = range(4)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIR, (PAIR, "u"): USER}
#: The one role that can be inserted or given at each top.
GIVEN = ("user", "user", "assistant", "user")
ACCEPTED = (START, PAIR)
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
#: A turn's letter tells its role's initial (``x`` for any other role) and whether it is sound, truncated or has to go.
SOUND, CUT, GONE = "suax", "SUAX", "0123"
INITIAL = {letter: initial for letters in (SOUND, CUT, GONE) for letter, initial in zip(letters, SOUND)}
FAULTS = ("blank", "duplicate", "truncated")
SPACE = r"\x20\x09-\x0D"
Stacks = dict[int, tuple[int, str]]


def merge(stacks: Stacks, top: int, cost: int, audit: str) -> None:
    if top not in stacks or (cost, audit) < stacks[top]:
        stacks[top] = cost, audit


def inserted(stacks: Stacks) -> Stacks:
    """The stacks after any insertions. Two lead from every top to every other that can follow it."""
    out = dict(stacks)
    for _ in range(2):
        for top, (cost, audit) in list(out.items()):
            merge(out, SHIFT[top, GIVEN[top][0]], cost + INSERT, audit + "I")
    return out


@lru_cache(100_000)
def parsed(letters: str, top: int) -> Stacks:
    """The best edits of a piece that begins at ``top``, for each top that it can end at."""
    stacks: Stacks = {top: (0, "")}
    for letter in letters:
        after: Stacks = {}
        for top, (cost, audit) in inserted(stacks).items():
            merge(after, top, cost + DELETE, audit + "D")
            if letter not in GONE:
                price = cost + TRUNCATED * (letter in CUT)
                merge(after, SHIFT[top, GIVEN[top][0]], price + REROLE, audit + "R")
                if (top, INITIAL[letter]) in SHIFT:
                    merge(after, SHIFT[top, INITIAL[letter]], price, audit + "K")
        stacks = after
    return inserted(stacks)


def chained(pieces: list[list[tuple[int, int, int, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """The cheapest way through pieces given as (begin, end, cost, audit): its cost, and each piece's begin and audit."""
    stacks: Stacks = {START: (0, "")}
    came = []
    for ways in pieces:
        after: Stacks = {}
        back = {}
        for begin, end, cost, audit in ways:
            if begin in stacks:
                total = stacks[begin][0] + cost, stacks[begin][1] + audit
                if end not in after or total < after[end]:
                    after[end], back[end] = total, (begin, audit)
        stacks = after
        came.append(back)
    top = min((t for t in ACCEPTED if t in stacks), key=stacks.__getitem__)
    cost, path = stacks[top][0], []
    for back in reversed(came):
        path.append(back[top])
        top = back[top][0]
    return cost, path[::-1]


def replayed(letters: str, top: int, audit: str) -> list[tuple[int | None, int, str, str | None]]:
    """What ``audit`` leaves of a piece: (turn, number of the edit, edit, new role)."""
    out, turn = [], 0
    for step, edit in enumerate(audit):
        if edit != "D":
            role = GIVEN[top] if edit in "IR" else None
            out.append((None if edit == "I" else turn, step, edit, role))
            top = SHIFT[top, role[0] if role else INITIAL[letters[turn]]]
        turn += edit != "I"
    return out


def _ways(letters: pd.Series) -> pd.Series:
    return pd.Series([[(begin, end, cost, audit) for begin in range(4) for end, (cost, audit) in parsed(x, begin).items()]
                      for x in letters])


def _chain(pieces: pd.Series) -> pd.DataFrame:
    found = [chained([[(w["begin"], w["end"], w["cost"], w["audit"]) for w in p["ways"]] for p in some]) for some in pieces]
    return pd.DataFrame({"cost": [cost for cost, _ in found],
                         "parts": [[(p["piece"], top, audit) for p, (top, audit) in zip(some, path)]
                                   for some, (_, path) in zip(pieces, found)]})


def _replay(letters: pd.Series, top: pd.Series, audit: pd.Series) -> pd.Series:
    return pd.Series([replayed(*x) for x in zip(letters, top, audit)])


def stored(df: DataFrame, label: str) -> DataFrame:
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation and the cheapest edits that mend its turn structure.

    Turns are taken in the order of ``turn_col``, nulls first, then by role and
    text. Each has at most one fault: ``blank`` (nothing but white space),
    ``duplicate`` (role and text of an earlier turn) or ``truncated`` (no full
    stop, exclamation or question mark at its end). Null roles and texts count as
    one space, and rows without a conversation as one conversation.

    Returns two tables. The repaired turns: the conversation, ``piece`` and
    ``step``, by which its turns are ordered, ``edit`` (K kept, R other role, I
    inserted), role and text, which is empty for an inserted turn. And one row per
    conversation: ``gaps`` (numbers missing among its turns), the number of turns
    with each fault, ``illegal`` (neighbours whose roles must not follow each
    other), ``cost`` and ``audit``, the edits in order with D for a deleted turn.
    """
    keys = [F.col(conv_col), F.col(turn_col), F.coalesce(role_col, F.lit(" ")), F.coalesce(text_col, F.lit(" "))]
    rows = turns.select(*[k.alias(n) for k, n in zip(keys, ("conv", "turn", "role", "text"))])
    rows = stored(rows.repartitionByRange("conv", "turn", "role", F.substring("text", 1, 64))
                  .sortWithinPartitions("conv", "turn", "role", "text")
                  .withColumn("place", F.monotonically_increasing_id()), "turns")

    initial = F.substring("role", 1, 1)
    marked = rows.select("conv", "turn", "place", F.when(initial.isin(*"sua"), initial).otherwise("x").alias("initial"),
                         (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"),
                         (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("cut"), F.sha2("text", 256).alias("digest"), "role")
    first = marked.groupBy("conv", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    marked = (marked.join(first, "place", "left").withColumn("duplicate", ~F.col("blank") & F.col("new").isNull())
              .withColumn("truncated", ~F.col("blank") & ~F.col("duplicate") & F.col("cut")))
    letter = (F.when(F.col("blank") | F.col("duplicate"), F.translate("initial", SOUND, GONE))
              .when(F.col("truncated"), F.upper("initial")).otherwise(F.col("initial")))
    in_order = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    pieces = stored(marked.groupBy("conv", F.shiftright("place", PIECE_BITS).alias("piece"))
                    .agg(in_order.alias("t"), *[F.count_if(f).alias(f) for f in FAULTS],
                         F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"))
                    .select("conv", F.get("t.place", F.lit(0)).alias("piece"), F.col("t.place").alias("places"),
                            F.array_join("t.letter", "").alias("letters"), *FAULTS, "low", "high", "turns"), "conversation-pieces")

    ways = F.pandas_udf(_ways, "array<struct<begin:int,end:int,cost:long,audit:string>>")
    chain = F.pandas_udf(_chain, "cost long, parts array<struct<piece:long,top:int,audit:string>>")
    replay = F.pandas_udf(_replay, "array<struct<turn:int,step:int,edit:string,role:string>>")
    listed = (pieces.withColumn("ways", ways("letters")).groupBy("conv")
              .agg(F.array_sort(F.collect_list(F.struct("piece", "letters", "low", "high", "ways"))).alias("p"),
                   (F.max("high") - F.min("low") + 1 - F.sum("turns")).alias("missing"), *[F.sum(f).alias(f) for f in FAULTS])
              .withColumn("initials", F.translate(F.array_join("p.letters", ""), CUT + GONE, SOUND + SOUND)))
    # A turn number that two pieces share was counted in both.
    shared = F.size(F.filter("p", lambda x, i: x["low"] == F.get(F.col("p.high"), i - 1)))
    legal = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    chosen = stored(listed.select("conv", F.coalesce(F.col("missing") + shared, F.lit(0)).cast("long").alias("gaps"), *FAULTS,
                                  (F.length("initials") - 1 - legal).cast("long").alias("illegal"), chain("p").alias("c"))
                    .select("*", "c.*").drop("c"), "repairs")

    edits = (chosen.select("conv", F.inline("parts")).join(pieces.select("piece", "places", "letters"), "piece")
             .select("conv", "piece", "places", F.explode(replay("letters", "top", "audit")).alias("e"))
             .select("conv", "piece", "e.*", F.coalesce(F.get("places", "e.turn"), -1 - F.col("piece")).alias("place")))
    repaired = (edits.join(rows.select("place", F.col("role").alias("had"), "text"), "place", "left")
                .select(F.col("conv").alias(conv_col), "piece", "step", "edit", F.coalesce("role", "had").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")))
    audit = F.array_join("parts.audit", "").alias("audit")
    return repaired, chosen.select(F.col("conv").alias(conv_col), "gaps", *FAULTS, "illegal", "cost", audit)
