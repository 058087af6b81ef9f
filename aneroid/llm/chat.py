"""Format conversations for training using only DataFrame functions.

A chat template defines each role's markers and a finite-state machine whose state is the previous
turn's role. Every turn makes one transition and emits three segments: an opening marker, the
escaped text and a closing marker. Each segment carries a loss mask flag.

:func:`format_conversations` returns one training example per row. :func:`format_turns` returns the
same segments per turn, for conversations too long to fit in a row. Both shuffle the text once.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aneroid.functions.evaluation import bind, evaluate_once

# Conversations are partitioned into chunks of 2**9 turn numbers, which are processed in parallel.
_STRETCH_BITS = 9
_LAST_CHUNK = 2**62


@dataclass(frozen=True)
class Role:
    """A role's turn markers, its allowed next roles and whether it may end a conversation.

    ``trained`` includes the turn's text in the loss; ``trained_closing`` includes its closing marker.
    """

    opening: str
    closing: str
    followed_by: tuple[str, ...] = ()
    final: bool = False
    trained: bool = False
    trained_closing: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template: its ``roles``, the allowed ``first`` roles and markers for unknown roles.

    The three ``other`` markers go before the role name, between name and text, and after the text.
    A marker inside a name or text is escaped with a backslash after its first character. One that
    already looks escaped gets an extra backslash, which makes the escaping reversible.
    """

    roles: Mapping[str, Role]
    first: tuple[str, ...]
    other: tuple[str, str, str]

    def __post_init__(self):
        reserved_chars = {marker[:1] for marker in self.markers} | {"\\"}
        if any(
            len(m) < 2 or m[0] == "\\" or reserved_chars & set(m[1:])
            for m in self.markers
        ):
            raise ValueError(
                "no marker may hold a backslash, or further on what any starts with"
            )
        if any(a.startswith(b) for a, b in permutations(self.markers, 2)):
            raise ValueError("no marker may begin with another")
        closings = {role.closing for role in self.roles.values()} | set(self.other[1:])
        if len(set(self.openings) - closings) < len(self.openings):
            raise ValueError("every role needs an opening marker of its own")

    @property
    def openings(self) -> list[str]:
        """The markers that begin a turn."""
        return [*[role.opening for role in self.roles.values()], self.other[0]]

    @property
    def markers(self) -> list[str]:
        """All distinct markers, sorted."""
        closings = [role.closing for role in self.roles.values()]
        return sorted({*self.openings, *closings, *self.other})

    def escape(self, text: Column) -> Column:
        """Escape every marker in ``text``."""
        pattern = "|".join(
            rf"{re.escape(m[0])}(?=\\*+{re.escape(m[1:])})" for m in self.markers
        )
        return F.regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        pattern = "|".join(
            rf"(?<={re.escape(m[0])}\\)(?=\\*+{re.escape(m[1:])})" for m in self.markers
        )
        return F.regexp_replace(text, rf"\\(?:{pattern})", "")

    def of(self, role: Column, attribute: str) -> Column:
        """Look up a :class:`Role` attribute for the ``role`` column; null for unknown roles."""
        values = {name: getattr(spec, attribute) for name, spec in self.roles.items()}
        literals = {
            name: list(v) if isinstance(v, tuple) else v for name, v in values.items()
        }
        return F.coalesce(
            *[F.when(role == name, F.lit(value)) for name, value in literals.items()]
        )


INSTRUCT = Template(
    roles={
        "system": Role("[SYS]", "[/SYS]", followed_by=("user",)),
        "user": Role("[INST]", "[/INST]", followed_by=("assistant",)),
        "assistant": Role(
            "<s>", "</s>", followed_by=("user", "tool"), final=True, trained=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", followed_by=("assistant", "tool")),
    },
    first=("system", "user"),
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
)


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    return conversations.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )


def _with_turn_states(conversations: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``position`` and its starting ``state`` (the previous role).

    Each chunk starts with a synthetic seed row that carries over the prior turn count and role.
    """
    turns = _normalize_turns(conversations).selectExpr(
        "*",
        f"coalesce(turn >> {_STRETCH_BITS}, {_LAST_CHUNK}) AS stretch",
        "1L AS steps",
    )
    conv_window = Window.partitionBy("conv_id").orderBy("stretch")
    seed_rows = (
        turns.groupBy("conv_id", "stretch")
        .agg(
            F.count("*").alias("steps"),
            F.max(F.struct("turn", "role"))["role"].alias("role"),
        )
        .withColumn("steps", F.sum("steps").over(conv_window) - F.col("steps"))
        .withColumn("role", F.lag("role").over(conv_window))
    )
    is_turn = F.col("text").isNotNull()
    chunk_window = Window.partitionBy("conv_id", "stretch").orderBy(
        is_turn, "turn", "role", "text"
    )
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        turns.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("position", F.sum("steps").over(running_window) - 1)
        .withColumn("state", F.lag("role").over(chunk_window))
        .filter(is_turn)
    )


def _transition(
    state: Column, role: Column, text: Column, template: Template
) -> Column:
    """Apply one state transition, returning whether ``role`` is ``allowed`` and its ``segments``.

    The state before the first turn is null.
    """
    lookup = template.of
    expected_roles = F.when(state.isNull(), F.lit(list(template.first)))
    allowed = F.array_contains(
        expected_roles.otherwise(lookup(state, "followed_by")), role
    )
    name_prefix, name_suffix, other_closing = map(F.lit, template.other)
    other_opening = F.concat(name_prefix, template.escape(role), name_suffix)

    def make_segment(content: Column, loss: Column) -> Column:
        return F.struct(
            content.alias("text"), F.coalesce(loss, F.lit(False)).alias("loss")
        )

    segments = F.array(
        make_segment(F.coalesce(lookup(role, "opening"), other_opening), F.lit(False)),
        make_segment(template.escape(text), lookup(role, "trained")),
        make_segment(
            F.coalesce(lookup(role, "closing"), other_closing),
            lookup(role, "trained_closing"),
        ),
    )
    return F.struct(
        F.coalesce(allowed, F.lit(False)).alias("allowed"), segments.alias("segments")
    )


def _is_final_role(role: Column, template: Template) -> Column:
    return F.coalesce(template.of(role, "final"), F.lit(False))


def format_turns(conversations: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Run the state machine over ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per turn: ``conv_id``, ``position``, ``role``, whether the transition was
    ``allowed``, and ``segments`` (``text``, ``loss``). No conversation is collected into one row.

    A disallowed turn is still formatted, and the state machine continues from its role.
    Null roles and texts become empty strings. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept as separate turns. A null ``conv_id`` is a regular id.
    Long texts are not truncated, empty input returns no rows, and extra columns are ignored
    regardless of their names.
    """
    step = _transition(F.col("state"), F.col("role"), F.col("text"), template)
    with_steps = _with_turn_states(conversations).withColumn("step", step)
    return with_steps.select("conv_id", "position", "role", "step.*")


def validate(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Return ``valid`` and ``first_violation`` per conversation in :func:`format_turns` output.

    A conversation that merely ends on a non-final role is invalid with a null ``first_violation``.
    """
    return turns.groupBy("conv_id").agg(
        (
            F.every("allowed") & _is_final_role(F.max_by("role", "position"), template)
        ).alias("valid"),
        F.min(F.when(~F.col("allowed"), F.col("position"))).alias("first_violation"),
    )


def format_conversations(
    conversations: DataFrame, template: Template = INSTRUCT
) -> DataFrame:
    """Return one example per conversation: the :func:`validate` columns, ``segments`` and ``text``.

    Edge cases are handled as in :func:`format_turns`. Each example must fit in a single row; if it
    might not, store the turns instead.
    """
    turn_struct = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "text")
    turns = F.col("turns")

    def apply_transition(turn: Column, index: Column) -> Column:
        return _transition(
            F.get(turns, index - 1)["role"], turn["role"], turn["text"], template
        )

    first_violation = F.nullif(F.array_position("steps.allowed", False), F.lit(0)) - 1
    ends_on_final_role = _is_final_role(F.element_at(turns, -1)["role"], template)
    return (
        _normalize_turns(conversations)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .withColumn("steps", evaluate_once(F.transform(turns, apply_transition)))
        .select(
            "conv_id",
            (first_violation.isNull() & ends_on_final_role).alias("valid"),
            first_violation.alias("first_violation"),
            F.flatten("steps.segments").alias("segments"),
        )
        .withColumn("text", F.array_join("segments.text", ""))
    )


def parse(text: Column, template: Template = INSTRUCT) -> Column:
    """Parse a formatted conversation into turns with their original ``role`` and ``text``."""
    turn_start_pattern = f"(?={'|'.join(map(re.escape, template.openings))})"
    marker_pattern = "|".join(map(re.escape, template.markers))

    def parse_turn(turn: Column) -> Column:
        roles = template.roles.items()
        role_matches = [
            F.when(turn.startswith(role.opening), name) for name, role in roles
        ]
        return bind(
            F.split(turn, marker_pattern),
            lambda parts: F.struct(
                F.coalesce(*role_matches, template.unescape(parts[1])).alias("role"),
                template.unescape(F.element_at(parts, -2)).alias("text"),
            ),
        )

    return F.transform(F.split(text, turn_start_pattern), parse_turn)


def extract_loss_text(segments: Column, template: Template = INSTRUCT) -> Column:
    """Unescape and concatenate the segments included in the loss, with no separator."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(F.transform(loss_segments["text"], template.unescape), "")
