"""Chat transcripts for training: one marked-up text per conversation, with a loss flag per segment.

A declarative template says which text opens and closes a turn, which roles may follow which,
and whose words are trained on. A finite-state machine over the roles checks the order of
turns. Everything is built from DataFrame expressions.

Control strings inside a text are escaped: every ``<``, any number of backslashes and ``|``
gets one backslash more, so no text can open or close a turn, and taking one away restores it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    open: str = "<|im_start|>"
    close: str = "<|im_end|>\n"
    #: State (the last role, "" at the start) -> roles that may come next.
    next_roles: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")), ("system", ("user",)), ("user", ("assistant",)), ("assistant", ("user",)))
    #: States in which a conversation may end.
    last_roles: tuple[str, ...] = ("assistant",)
    #: Roles whose texts count in the loss.
    trained: tuple[str, ...] = ("assistant",)


CHAT = Template()


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _valid(roles: str, template: Template) -> Column:
    """Run the machine over the roles; a role that may not follow leads to null for good."""
    moves = F.create_map(*[F.lit(x) for state, roles in template.next_roles for r in roles for x in (f"{state}>{r}", r)])
    end = F.aggregate(roles, F.lit(""), lambda state, role: moves[F.concat(state, F.lit(">"), role)])
    return F.coalesce(end.isin(*template.last_roles), F.lit(False))


def format_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (array of ``text`` and ``loss``) and ``valid``.

    The segments in a row are the formatted conversation; ``loss`` holds for the texts of
    trained roles alone, not for the marks around them. Turns are in the order of ``turn``;
    rows that repeat a turn follow each other by role and text. A null role or text is empty.
    ``valid`` tells whether the roles follow the template's order; nothing is dropped. Rows
    without ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        # A line break would end the role's line early.
        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit(" "))
        return F.array(segment(F.concat(F.lit(template.open), role, F.lit("\n")), F.lit(False)),
                       segment(escape(t["text"]), t["role"].isin(*template.trained)),
                       segment(F.lit(template.close), F.lit(False)))

    return chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                        _valid(F.transform("turns", lambda t: t["role"]), template).alias("valid"))


def read_chats(chats: DataFrame, template: Template = CHAT) -> DataFrame:
    """Read formatted conversations back.

    Adds ``formatted`` (the whole text), ``turns`` (array of ``role`` and ``text``, parsed
    from it) and ``loss_text`` (what is trained on, unescaped).
    """
    whole = chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    parts = F.filter(F.split("formatted", r"\Q" + template.open + r"\E"), lambda p: p != "")

    def turn(part: Column) -> Column:
        line = F.locate("\n", part)
        body = F.substring(part, line + 1, F.length(part) - line - len(template.close))
        return F.struct(unescape(F.substring(part, F.lit(1), line - 1)).alias("role"), unescape(body).alias("text"))

    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return whole.select("*", F.transform(parts, turn).alias("turns"), F.array_join(trained, "").alias("loss_text"))
