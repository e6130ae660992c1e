"""Chat records of different layouts as canonical turns and training text.

A record's layout is told by its schema fingerprint, a hash of its field names
and how they are nested, which selects a declarative mapping to turns.  Turns are written
with role markers; marker strings inside texts are escaped so that they can
neither end a turn nor get lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .pseudonyms import bind

TURNS = "array<struct<role:string,text:string>>"
START, END = "<|im_start|>", "<|im_end|>"

# Marker strings of common chat templates, split after the first character.
_MARKERS = r"(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"
_PLAIN, _ESCAPED = r"([<\[])(\\*)" + _MARKERS, r"([<\[])\\(\\*)" + _MARKERS

# The type of a field that holds neither an object nor a list.
_PLAIN_TYPE = r": [A-Z]+(?:\(\d+, ?\d+\))?(?=[,>])"


@dataclass(frozen=True)
class ListLayout:
    """Records with a list of messages: where it is, and its two fields."""

    items: str
    role: str
    text: str

    @property
    def shape(self) -> str:
        return f"OBJECT<{self.items}: ARRAY<OBJECT<{', '.join(sorted((self.role, self.text)))}>>>"

    def turns(self, record: Column) -> Column:
        kind = f"`{self.items}` array<struct<`{self.role}`:string,`{self.text}`:string>>"
        return F.transform(F.from_json(record, kind)[self.items],
                           lambda item: _turn(_canonical_role(item[self.role]), item[self.text]))


@dataclass(frozen=True)
class FlatLayout:
    """Records with one field for each turn: (field, role) in order.  Fields of
    the same role that follow each other make one turn, joined by a blank line."""

    fields: tuple[tuple[str, str], ...]

    @property
    def shape(self) -> str:
        return f"OBJECT<{', '.join(sorted(name for name, _ in self.fields))}>"

    def turns(self, record: Column) -> Column:
        parsed = F.from_json(record, ", ".join(f"`{name}` string" for name, _ in self.fields))
        groups: list[tuple[str, list[str]]] = []
        for name, role in self.fields:
            if groups and groups[-1][0] == role:
                groups[-1][1].append(name)
            else:
                groups.append((role, [name]))
        return F.array(*[
            _turn(F.lit(role), parsed[names[0]] if len(names) == 1 else F.array_join(
                F.filter(F.array(*[parsed[name] for name in names]), lambda text: text != ""), "\n\n"))
            for role, names in groups])


LAYOUTS = (
    ListLayout("messages", "role", "content"),
    ListLayout("conversations", "from", "value"),
    FlatLayout((("prompt", "user"), ("completion", "assistant"))),
    FlatLayout((("prompt", "user"), ("response", "assistant"))),
    FlatLayout((("system", "system"), ("prompt", "user"), ("response", "assistant"))),
    FlatLayout((("instruction", "user"), ("output", "assistant"))),
    FlatLayout((("instruction", "user"), ("input", "user"), ("output", "assistant"))),
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _canonical_role(role: Column) -> Column:
    return F.when(role == "human", "user").when(role == "gpt", "assistant").otherwise(role)


def schema_fingerprint(record: Column) -> Column:
    """A hash of the field names of a JSON record and how they are nested.

    Neither the order of fields nor their values count: a text stays a text
    when it looks like JSON itself.  The objects of a list count as one with
    all their fields.  Null and invalid records have no fingerprint.
    """
    types = F.schema_of_variant(F.try_parse_json(record))
    return bind(F.regexp_replace(types, _PLAIN_TYPE, ""), lambda shape: F.when(shape.isNotNull(), F.xxhash64(shape)))


def canonical_turns(record: Column, layouts=LAYOUTS) -> Column:
    """The turns (role, text) of a JSON record by the mapping of its layout.

    Missing roles and texts are empty.  A record of no known layout gives null.
    """
    def choose(found: Column) -> Column:
        result = F.lit(None).cast(TURNS)
        for layout in layouts:
            known = F.xxhash64(F.lit(layout.shape))
            result = F.when(found == known, layout.turns(record)).otherwise(result)
        return result

    return bind(schema_fingerprint(record), choose)


def escape(text: Column) -> Column:
    """Put one more backslash into every marker string, escaped or not."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _write_role(role: Column) -> Column:
    """A role on one line; its own line breaks are written as ``%0A``."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _read_role(text: Column) -> Column:
    return F.replace(F.replace(unescape(text), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def training_segments(turns: Column) -> Column:
    """The training text in segments (text, learn) that follow each other.

    ``learn`` is the loss mask: it is set for what an assistant says, without
    the markers around it.
    """
    def written(turn: Column) -> Column:
        segment = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
        return F.array(segment(F.concat(F.lit(START), _write_role(turn["role"]), F.lit("\n")), F.lit(False)),
                       segment(escape(turn["text"]), turn["role"] == "assistant"),
                       segment(F.lit(END + "\n"), F.lit(False)))

    return F.flatten(F.transform(turns, written))


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns that a training text was written from."""
    parts = F.split(text, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: bind(
        F.instr(part, "\n"), lambda at: _turn(_read_role(part.substr(F.lit(len(START) + 1), at - len(START) - 1)),
                                              unescape(part.substr(at + 1, F.length(part))))))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda segment: segment["learn"]),
                                    lambda segment: unescape(segment["text"])), "")
