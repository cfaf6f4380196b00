"""Chat formatting by a state machine over roles, in built-in functions only.

A template declares the machine: which role may speak in which state, and which segments a role's turn
emits, with or without loss. Emitting is row by row. For validation, each stretch of a conversation is
reduced to its effect on every state and the effects are chained, so no task needs all of its turns.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import nested_literal
from staylens.llm.columns import let, null_to_empty_string

TURNS_PER_CHUNK = 1024


@dataclass(frozen=True)
class RoleFormat:
    """The control strings around a role's text, and whether the text and the closer are trained on."""

    opener: str
    closer: str
    text_loss: bool = False
    closer_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format. `transitions` maps a state and a role to the next state; the first is the start.

    A role without a frame is written in the `stranger` frame as its name, `name_end` and its text.
    """

    begin: str
    frames: Mapping[str, RoleFormat]
    transitions: dict[str, dict[str, str]]
    final_states: tuple[str, ...]
    stranger: RoleFormat = RoleFormat("[ROLE]", "[/TURN]")
    name_end: str = "[/ROLE]"

    def __post_init__(self) -> None:
        controls = self.controls
        reserved = {control[:1] for control in controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "Control strings need a lead character that none has inside, and no backslash."
            )
        if any(one.startswith(other) for one, other in permutations(controls, 2)):
            raise ValueError("No control string may begin with another.")
        if len(set(self.openers) - {self.begin, self.name_end, *self.closers}) != len(
            self.openers
        ):
            raise ValueError("Every frame needs an opener of its own.")

    @property
    def openers(self) -> list[str]:
        return [frame.opener for frame in (*self.frames.values(), self.stranger)]

    @property
    def closers(self) -> list[str]:
        return [frame.closer for frame in (*self.frames.values(), self.stranger)]

    @property
    def controls(self) -> list[str]:
        return sorted({self.begin, self.name_end, *self.openers, *self.closers})


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    frames={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", text_loss=True),
    },
    transitions={
        "new": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
)


def _control_prefix_pattern(template: ChatTemplate) -> str:
    """A pattern for the first character of a control string, which backslashes may follow."""
    leads = (
        rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
        for control in template.controls
    )
    return f"({'|'.join(leads)})"


def escape(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Break up each control string with one more backslash after its first character."""
    return F.regexp_replace(text, _control_prefix_pattern(template), r"$1\\")


def unescape(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """The exact inverse of `escape`."""
    return F.regexp_replace(text, _control_prefix_pattern(template) + r"\\", "$1")


def _collect_sorted(position: Column, *fields: Column | str) -> Column:
    """Gather a group's rows as structs, sorted by position with null last, then by the fields."""
    entry = F.struct(
        position.isNull().alias("unplaced"), position.alias("position"), *fields
    )
    return F.sort_array(F.collect_list(entry))


def validate_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Run the machine over each conversation's roles.

    Returns conv_id, valid_turns (turns before the first one out of order), valid (there is no such
    turn) and complete (valid, and ending in a final state).
    """
    table = nested_literal(template.transitions, "map<string,map<string,string>>")
    states = nested_literal(list(template.transitions), "array<string>")

    def progress(state: Column, accepted: Column) -> Column:
        """Where a run stands. Its state is null once a turn was refused."""
        return F.struct(state.alias("state"), accepted.cast("long").alias("accepted"))

    def take_turn(run: Column, role: Column) -> Column:
        state = table[run["state"]][role]
        return progress(state, run["accepted"] + state.isNotNull().cast("long"))

    def take_stretch(run: Column, effects: Column) -> Column:
        effect = F.get(effects, F.array_position(states, run["state"]).cast("int") - 1)
        return progress(
            effect["state"], run["accepted"] + F.coalesce(effect["accepted"], F.lit(0))
        )

    effects = F.transform(
        states, lambda state: F.aggregate("roles", progress(state, F.lit(0)), take_turn)
    )
    stretches = (
        turns.select("conv_id", "turn", null_to_empty_string("role").alias("role"))
        .groupBy("conv_id", F.floor(F.col("turn") / TURNS_PER_CHUNK).alias("stretch"))
        .agg(_collect_sorted(F.col("turn"), "role")["role"].alias("roles"))
        .select("conv_id", "stretch", effects.alias("effects"))
    )
    chain = _collect_sorted(F.col("stretch"), "effects")["effects"]
    whole_run = F.aggregate(chain, progress(states[0], F.lit(0)), take_stretch)
    runs = stretches.groupBy("conv_id").agg(whole_run.alias("run"))
    valid = F.col("run.state").isNotNull()
    complete = valid & F.col("run.state").isin(*template.final_states)
    return runs.select(
        "conv_id",
        F.col("run.accepted").alias("valid_turns"),
        valid.alias("valid"),
        complete.alias("complete"),
    )


def _segment(text: Column | str, loss: bool = False) -> Column:
    return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))


def build_turn_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """conv_id, turn, role and the `segments` (text, loss) that each turn emits. Nothing is shuffled."""

    def framed(frame: RoleFormat, body: Column) -> Column:
        return F.array(
            _segment(frame.opener),
            _segment(body, frame.text_loss),
            _segment(frame.closer, frame.closer_loss),
        )

    role = null_to_empty_string("role")
    text = escape(null_to_empty_string("text"), template)
    known = (
        F.when(role == name, framed(frame, text))
        for name, frame in template.frames.items()
    )
    unknown = framed(
        template.stranger,
        F.concat(escape(role, template), F.lit(template.name_end), text),
    )
    return turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.coalesce(*known, unknown).alias("segments"),
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """One training example per conv_id: segments, their joined text, and the columns of `validate_turns`.

    Turns go by `turn`, null last, then by role and text. Null roles and texts count as empty, and rows
    without a conv_id form one conversation. Every row is written, repeated or out of order; the verdict
    tells. An example is one value, so use `turn_segments` for conversations that no row can hold. Other
    columns are ignored, and an empty table gives no rows.
    """
    emitted = F.flatten(_collect_sorted(F.col("turn"), "role", "segments")["segments"])
    segments = F.array_prepend(emitted, _segment(template.begin)).alias("segments")
    # As a struct, a null id joins like any other, and the join reuses the partitioning of the grouping.
    key = F.struct("conv_id").alias("key")
    examples = build_turn_segments(turns, template).groupBy(key).agg(segments)
    verdicts = validate_turns(turns, template)
    text = F.array_join("segments.text", "").alias("text")
    judged = examples.join(verdicts.select(key, "*"), "key")
    return judged.select("conv_id", "segments", text, *verdicts.columns[1:])


def parse_turns(
    formatted: Column | str, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Read a formatted text back into its turns, as an array of (role, text)."""

    def turn(role: Column, body: Column) -> Column:
        return F.struct(role.alias("role"), unescape(body, template).alias("text"))

    def inside(part: Column, frame: RoleFormat) -> Column:
        return F.substring(
            part,
            len(frame.opener) + 1,
            F.length(part) - len(frame.opener + frame.closer),
        )

    def read(part: Column) -> Column:
        known = (
            F.when(
                part.startswith(frame.opener), turn(F.lit(role), inside(part, frame))
            )
            for role, frame in template.frames.items()
        )
        halves = F.split(inside(part, template.stranger), re.escape(template.name_end))
        return F.coalesce(
            *known,
            let(halves, lambda half: turn(unescape(half[0], template), F.get(half, 1))),
        )

    parts = F.split(formatted, f"(?={'|'.join(map(re.escape, template.openers))})")
    return F.transform(F.filter(parts, lambda _, at: at > 0), read)


def extract_loss_text(
    segments: Column | str, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """All text under the loss mask, unescaped and joined."""
    trained = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(
        F.transform(trained, lambda segment: unescape(segment["text"], template)), ""
    )


def compute_chat_digests(
    examples: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Counts and SHA-256 digests read back from `format_chats`, for auditing it against its input."""
    read = examples.withColumns(
        {
            "turns": parse_turns("text", template),
            "loss": extract_loss_text("segments", template),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid_turns",
        "valid",
        "complete",
    )
