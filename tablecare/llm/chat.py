"""Chat transcripts as training text, with marks for turns and for what is trained on.

A template declares the roles: what opens and closes each one's turns, whose words are
trained on, and who may speak after whom. The speakers are the states of a finite-state
machine: each turn moves it to its role, and a turn that the template does not allow after
the one before it is a fault. The machine emits three segments for every turn: its opening
mark, its text and its closing mark.

Marks that occur inside a text get a backslash after their first character, and one more
where they have some already. So no text can end its own turn or start another, and
`read_chats` gets every text back as it was.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Opens and ends the name of a role that the template does not list, and closes its turn.
NAME, NAMED, CLOSE = "[ROLE]", "[/ROLE]", "[END]"


@dataclass(frozen=True)
class Role:
    """How turns of one role are written: text before and after them, the mark that ends them, and whether they are trained on."""

    before: str
    after: str
    mark: str
    trained: bool = False
    follows: tuple[str, ...] = ()


@dataclass(frozen=True)
class Template:
    """Roles by name; '' in `follows` stands for the start of a conversation.

    Each role's `after` ends in its `mark`, which no other role uses. Marks start with `[`
    or `<` and hold neither of them further on.
    """

    roles: dict[str, Role] = field(default_factory=lambda: {
        "system": Role("<s>[SYS] ", " [/SYS]", "[/SYS]", follows=("",)),
        "user": Role("<s>[INST] ", " [/INST]", "[/INST]", follows=("", "system", "assistant")),
        "assistant": Role(" ", " </s>", "</s>", trained=True, follows=("user",)),
    })

    def marks(self) -> list[str]:
        """Every string that texts must not contain as it stands."""
        written = "".join(role.before + role.after for role in self.roles.values())
        return sorted({*re.findall(r"[<\[][^<\[\]>]*[>\]]", written), NAME, NAMED, CLOSE})


def _site(template: Template, slashes: str) -> str:
    """A mark inside a text: its first character, backslashes, and the rest of it."""
    rest = "|".join(re.escape(mark[1:]) for mark in template.marks())
    return rf"([<\[]){slashes}(\\*(?:{rest}))"


def escape(text: Column, template: Template) -> Column:
    """The text with all marks in it made harmless."""
    return F.regexp_replace(text, _site(template, ""), r"$1\\$2")


def unescape(text: Column, template: Template) -> Column:
    """What `escape` was given."""
    return F.regexp_replace(text, _site(template, r"\\"), "$1$2")


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Write each conversation as segments of text, each marked as trained on or not.

    `turns` has conv_id, turn, role and text; other columns are ignored. Returns for each
    conv_id: segments, an array of (text, trained) that make up the conversation one after
    another, and faults, the positions from 0 of the turns that the template does not allow
    where they stand. Such turns are written like others, so no text is lost.

    Turns are ordered by number, then by role and text, and repeated rows all count. A NULL
    turn number comes first. A NULL text or role counts as empty; a role that the template
    does not list is written with its name and is always a fault. Rows without conv_id make
    up one conversation. An empty table gives an empty result. A conversation is one value
    of the result, so it has to fit into memory.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.select("conv_id", said.alias("said")).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    before_it = F.concat(F.array(F.lit("")), F.transform("said", lambda t: F.when(t["role"].isin(*template.roles), t["role"]).otherwise("")))
    paired = gathered.select("conv_id", F.transform(
        F.arrays_zip("said", F.slice(before_it, 1, F.size("said")).alias("last")),
        lambda x: F.struct(x["said"]["role"].alias("role"), x["said"]["text"].alias("text"), x["last"].alias("last")),
    ).alias("said"))

    def choose(turn: Column, of, otherwise: Column) -> Column:
        chosen = otherwise
        for name, role in template.roles.items():
            chosen = F.when(turn["role"] == name, of(role)).otherwise(chosen)
        return chosen

    def emit(turn: Column) -> Column:
        named = F.concat(F.lit(NAME), escape(turn["role"], template), F.lit(NAMED))
        return F.array(
            _segment(choose(turn, lambda r: F.lit(r.before), named), F.lit(False)),
            _segment(escape(turn["text"], template), choose(turn, lambda r: F.lit(r.trained), F.lit(False))),
            _segment(choose(turn, lambda r: F.lit(r.after), F.lit(CLOSE)), F.lit(False)),
        )

    allowed = lambda turn: choose(turn, lambda r: turn["last"].isin(*r.follows), F.lit(False))
    numbered = F.transform("said", lambda turn, k: F.when(~allowed(turn), k))
    return paired.select("conv_id", F.flatten(F.transform("said", emit)).alias("segments"), F.array_compact(numbered).alias("faults"))


def whole_text(segments: str | Column = "segments") -> Column:
    """A conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_chats(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Get the turns back from what `format_chats` wrote.

    Returns conv_id, turns (an array of role and text, read from the marks of the whole
    text), trained (an array of the texts under the loss flags) and n_chars (the length of
    the whole text).
    """
    ends = {role.mark: name for name, role in template.roles.items()} | {CLOSE: ""}
    behind = "|".join(map(re.escape, ends))
    written = formatted.select("conv_id", whole_text().alias("written"), F.filter("segments", lambda s: s["trained"]).alias("trained"))
    pieces = F.filter(F.split("written", f"(?<={behind})"), lambda piece: piece != "")

    def read(piece: Column) -> Column:
        name_end = F.locate(NAMED, piece)
        inner = lambda skip, drop: F.substring(piece, skip + 1, F.length(piece) - skip - drop)
        turn = F.struct(
            unescape(F.substring(piece, F.lit(len(NAME) + 1), name_end - len(NAME) - 1), template).alias("role"),
            unescape(inner(name_end + len(NAMED) - 1, F.lit(len(CLOSE))), template).alias("text"),
        )
        for name, role in template.roles.items():
            text = unescape(inner(F.lit(len(role.before)), F.lit(len(role.after))), template)
            turn = F.when(piece.endswith(role.mark), F.struct(F.lit(name).alias("role"), text.alias("text"))).otherwise(turn)
        return turn

    trained = F.transform("trained", lambda s: unescape(s["text"], template))
    return written.select("conv_id", F.transform(pieces, read).alias("turns"), trained.alias("trained"), F.length("written").alias("n_chars"))
