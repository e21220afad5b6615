"""Chat records of many layouts as turns, and turns as text with control strings and a loss mask.

Data sets keep conversations in different shapes: a prompt with its completion, an instruction
with an input, lists of messages, one row for each turn. The nested field paths of a table are
hashed, and the hash selects the mapping that turns its records into rows of ``role`` and
``text``. A mapping only names fields, so a new layout is one more line of :data:`LAYOUTS`.

Every turn is formatted for itself; a conversation's text is its turns' texts in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# Roles that some data sets give other names.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Turn:
    """A turn's role, from a field or the same for all records, and the fields of its text."""

    text: tuple[str, ...]  # joined by an empty line; those that are null or empty are left out
    role: str = ""
    role_field: str = ""


@dataclass(frozen=True)
class Layout:
    """How a record's fields become turns. With ``each``, fields are those of this list's items."""

    turns: tuple[Turn, ...]
    each: str = ""
    optional: tuple[str, ...] = ()  # a turn all of whose fields are missing or null is left out

    def paths(self) -> Iterable[frozenset[str]]:
        """The sets of field paths that tables of this layout can have."""
        inside = f"{self.each}[]." if self.each else ""
        fields = {inside + f for t in self.turns for f in (*t.text, t.role_field) if f}
        for n in range(len(self.optional) + 1):
            for left_out in combinations(self.optional, n):
                yield frozenset(fields - set(left_out))


SYSTEM = Turn(("system",), "system")
LAYOUTS = {
    "turn rows": Layout((Turn(("text",), role_field="role"),)),
    "content rows": Layout((Turn(("content",), role_field="role"),)),
    "value rows": Layout((Turn(("value",), role_field="from"),)),
    "message rows": Layout((Turn(("message.content",), role_field="message.role"),)),
    "prompt and completion": Layout(
        (SYSTEM, Turn(("prompt",), "user"), Turn(("completion",), "assistant")), optional=("system", "completion")
    ),
    "prompt and response": Layout((SYSTEM, Turn(("prompt",), "user"), Turn(("response",), "assistant")), optional=("system",)),
    "completion": Layout((Turn(("completion",), "assistant"),)),
    "question and answer": Layout((Turn(("question",), "user"), Turn(("answer",), "assistant"))),
    "instruction": Layout(
        (SYSTEM, Turn(("instruction", "input"), "user"), Turn(("output",), "assistant")), optional=("system", "input")
    ),
    "messages": Layout((Turn(("content",), role_field="role"),), each="messages"),
    "conversations": Layout((Turn(("value",), role_field="from"),), each="conversations"),
}


def fingerprint(paths: Iterable[str]) -> str:
    """A hash of nested field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(paths): name for name, layout in LAYOUTS.items() for paths in layout.paths()}
KNOWN_PATHS = frozenset(path for layout in LAYOUTS.values() for paths in layout.paths() for path in paths)


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The paths of all fields that are not nested further; ``[]`` stands for a list's items."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def find_layout(records: DataFrame) -> str:
    """The name of the layout that the hash of the table's field paths selects.

    Fields that no layout has are not hashed: they are other columns of the table.
    """
    paths = KNOWN_PATHS.intersection(field_paths(records.schema))
    name = MAPPINGS.get(fingerprint(paths))
    if name is None:
        raise ValueError(f"No layout has exactly the fields {sorted(paths)}; name one of {sorted(LAYOUTS)}")
    return name


def canonical_turns(records: DataFrame, conversation: str, position: str | None = None, layout: str | None = None) -> DataFrame:
    """Rows ``conv_id, turn, part, role, text`` of records in any layout.

    ``conversation`` names the column that tells conversations apart, ``position`` the one that
    orders the records of a conversation; ``part`` counts the turns of a record. A layout
    is found by its fields unless it is named. A null role or text is empty. Where a record has
    several turns, those whose text fields are all null are left out.
    """
    chosen = LAYOUTS[layout or find_layout(records)]
    present = set(field_paths(records.schema))
    made_of = [t for t in chosen.turns if chosen.each or t.role_field or present.intersection(t.text)]
    renamed = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])

    def build(turn: Turn, root: Column | None) -> Column:
        def field(name: str) -> Column:
            if root is not None:
                return root[name].cast("string")
            return F.col(".".join(f"`{x}`" for x in name.split("."))).cast("string")

        texts = [field(f) for f in turn.text if root is not None or f in present]
        if turn.role_field:
            role = field(turn.role_field)
            role = F.coalesce(renamed[role], role, F.lit("")) if turn.role_field == "from" else F.coalesce(role, F.lit(""))
        else:
            role = F.lit(turn.role)
        text = F.concat_ws("\n\n", *[F.nullif(t, F.lit("")) for t in texts])
        made = F.struct(role.alias("role"), text.alias("text"))
        return made if len(made_of) == 1 else F.when(F.coalesce(*texts).isNotNull(), made)

    if chosen.each:
        turns = F.transform(F.col(f"`{chosen.each}`"), lambda item: build(made_of[0], item))
    else:
        turns = F.filter(F.array(*[build(t, None) for t in made_of]), lambda t: t.isNotNull())
    order = F.col(f"`{position}`") if position else F.lit(None)
    rows = records.select(F.col(f"`{conversation}`").alias("conv_id"), order.cast("long").alias("turn"), F.posexplode(turns))
    return rows.select("conv_id", "turn", F.col("pos").alias("part"), "col.role", "col.text")


def escape(text: Column) -> Column:
    r"""``text`` without control strings: ``<|`` gets a backslash inside, and ``<\|`` one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    halves = F.split(unescape(role), re.escape("\\\\"), -1)
    return F.array_join(F.transform(halves, lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``formatted``, the turn between control strings, and its ``loss`` span.

    ``loss`` has the ``start`` (from 0) and ``length`` in characters of what a model learns to
    write: the text of an assistant's turn as it stands in ``formatted``. It is null for others.
    Control strings inside roles and texts are escaped, and :func:`read_turns` restores them.
    """
    head = F.concat(F.lit(TURN_START), escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    span = F.struct(F.length("head").alias("start"), F.length("body").alias("length"))
    return (
        turns.withColumns({"head": head, "body": body})
        .withColumn("formatted", F.concat("head", "body", F.lit(TURN_END + "\n")))
        .withColumn("loss", F.when(F.col("role") == LEARNED_ROLE, span))
        .drop("head", "body")
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """``formatted`` turns read back: ``role``, ``text`` and ``learned``, the text in the loss span."""
    inside = F.regexp_extract("formatted", rf"(?s)^{re.escape(TURN_START)}(.*){re.escape(TURN_END)}\n$", 1)
    end = F.instr(F.col("inside"), "\n")
    return formatted.withColumn("inside", inside).withColumns(
        {
            "role": unescape_role(F.substring("inside", F.lit(1), end - 1)),
            "text": unescape(F.substring("inside", end + 1, F.length("inside"))),
            "learned": unescape(F.substring("formatted", F.col("loss.start") + 1, F.col("loss.length"))),
        }
    ).drop("inside")
