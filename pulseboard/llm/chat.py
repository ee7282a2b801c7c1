"""Chat formatting that is proven by reading it back.

Turns are rendered between the control strings of a template. A text may hold
those strings itself, so each rendered turn is parsed again and compared with
its source; where the two differ, the role and the text are escaped. Escaping
puts a backslash after the first character of a control string, and one more
where a backslash stands there already, so it can always be undone. The whole
conversation is parsed and compared once more, and a difference is an error.

Everything is a Spark SQL expression. Turns are rendered where they are read;
only the gathering of a conversation moves data.

Defined results: a null role or text is an empty one; turns are ordered by
``turn``, nulls first, then by role and text; repeated rows are repeated turns;
rows without a ``conv_id`` form one conversation; other columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """Control strings: around a turn, between role and text, and others to keep out of texts."""

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    @property
    def control(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def __post_init__(self):
        firsts = {x[0] for x in self.control}
        if any(len(x) < 2 or ESCAPE in x or firsts & set(x[1:]) for x in self.control):
            raise ValueError("a control string needs two characters, no backslash, and a first "
                             "character that stands nowhere else in the control strings")

    @property
    def starts(self) -> str:
        return "[" + "".join(re.escape(x) for x in sorted({x[0] for x in self.control})) + "]"

    @property
    def ends(self) -> str:
        return "(?=" + "|".join(re.escape(x[1:]) for x in self.control) + ")"


def escape(text: Column, template: Template) -> Column:
    """Put one more backslash into everything that looks like a control string."""
    return F.regexp_replace(text, rf"({template.starts}\\*){template.ends}", r"$1\\")


def unescape(text: Column, template: Template) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"({template.starts}\\*)\\{template.ends}", "$1")


def render_turn(role: Column, text: Column, template: Template) -> Column:
    return F.concat(F.lit(template.opening), role, F.lit(template.separator), text,
                    F.lit(template.closing))


def parse(formatted: Column, template: Template) -> Column:
    """Turns as ``array<struct<role, text>>``.

    The texts run up to the next mark of the template. A bare reserved string
    inside a turn breaks the grammar and gives a null text.
    """
    turn = F.lit(f"(?s){re.escape(template.opening)}(.*?){re.escape(template.separator)}(.*?)"
                 f"{re.escape(template.closing)}")
    bare = "|".join(map(re.escape, template.control))

    def content(raw: Column) -> Column:
        return F.when(~raw.rlike(bare), unescape(raw, template))

    return F.zip_with(F.regexp_extract_all(formatted, turn, 1),
                      F.regexp_extract_all(formatted, turn, 2),
                      lambda role, text: F.struct(content(role).alias("role"),
                                                  content(text).alias("text")))


def format_conversations(rows: DataFrame, template: Template = Template(),
                         learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``loss_spans`` holds the start (from 1) and the length of each text of the
    role ``learn_from`` within ``formatted``; all other characters are masked.
    """
    source = F.array(F.struct(F.col("role"), F.col("text")))
    turns = rows.select(
        "conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    plain = render_turn(F.col("role"), F.col("text"), template)
    turns = turns.withColumn("conflict", ~parse(plain, template).eqNullSafe(source))
    turns = turns.withColumns({
        "shown_role": F.when(F.col("conflict"), escape(F.col("role"), template))
                       .otherwise(F.col("role")),
        "shown_text": F.when(F.col("conflict"), escape(F.col("text"), template))
                       .otherwise(F.col("text"))})
    turns = turns.withColumn("shown", render_turn(F.col("shown_role"), F.col("shown_text"),
                                                  template))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumn("end", F.sum(F.length("shown")).over(order))
    closing = F.length("shown_text") + len(template.closing)
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "end", "shown", "role", "text", (F.col("end") - closing + 1).alias("start"),
        F.length("shown_text").cast("long").alias("length")))).alias("turns"))
    gathered = gathered.withColumn("formatted", F.array_join("turns.shown", ""))
    same = parse(F.col("formatted"), template).eqNullSafe(
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    problem = F.raise_error(F.concat(F.lit("a conversation cannot be read back: "),
                                     F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    return gathered.select(
        "conv_id", F.when(same, F.col("formatted")).otherwise(problem).alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == learn_from),
                    lambda t: F.struct(t["start"].cast("int").alias("start"),
                                       t["length"].cast("int").alias("length")))
        .alias("loss_spans"))


def learned_text(formatted: Column, spans: Column, template: Template) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"], s["length"]), template)), "")


def read_back(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Counts and digests of the turns and of the learned text, read from ``formatted``."""
    parsed = conversations.select(
        "conv_id", parse(F.col("formatted"), template).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans"), template).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
