"""Format conversations for training using only built-in Spark functions.

A chat template defines the markers and a finite-state machine over roles that validates turn order.
Each turn is rendered as text segments with a loss mask. Conversations are split into pages with a
bounded number of turns, so even a very long one is distributed across tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    length,
    lit,
    map_from_arrays,
    max_by,
    replace,
    sequence,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substring,
    transform,
    when,
)

from podium.errors import PodiumError
from podium.operators.ordering import number_rows_by_group_size

START_STATE = "(start)"


def _default_transitions() -> dict[str, Sequence[str]]:
    return {
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `open_turn`, role, `open_text`, text, `close_turn`.

    The state is `START_STATE` or the most recent role. `transitions` lists the roles allowed after
    each state, and a conversation is complete if it ends in one of `final_states`. Text from
    `loss_roles` contributes to the loss, as does its closing marker if `learn_to_stop` is set.

    Markers and `reserved` strings in a role or text are encoded as `escape`, a number and a
    semicolon, so content cannot inject a turn. `unescaped` reverses this losslessly.
    """

    open_turn: str = "<s>[INST]"
    open_text: str = "[/INST]"
    close_turn: str = "</s>"
    reserved: Sequence[str] = ("<s>", "[INST]")
    escape: str = "\\"
    transitions: Mapping[str, Sequence[str]] = field(
        default_factory=_default_transitions
    )
    final_states: Sequence[str] = ("assistant",)
    loss_roles: Sequence[str] = ("assistant",)
    learn_to_stop: bool = False

    def __post_init__(self):
        control_tokens = self._controls()
        if len(self.escape) != 1 or self.escape in "0123456789;":
            raise PodiumError(
                "the escape must be one character, and no digit or semicolon"
            )
        if len(set(control_tokens)) < len(control_tokens):
            raise PodiumError("markers and reserved strings must differ")
        for token in control_tokens:
            if token[:1] in "0123456789;" or self.escape in token:
                raise PodiumError(
                    f"{token!r} could be confused with an escape sequence"
                )
            suffixes = tuple(token[i:] for i in range(1, len(token)))
            if any(marker.startswith(suffixes) for marker in control_tokens[:3]):
                raise PodiumError(f"{token!r} could form where a text meets a marker")

    def escaped(self, text: Column) -> Column:
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), self._codes(), text
        )

    def unescaped(self, text: Column) -> Column:
        pairs = [(code, token) for token, code in reversed(self._codes())]
        return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), pairs, text)

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from `state` to `role` is valid."""
        roles = [
            lit(list(roles)).cast("array<string>")
            for roles in self.transitions.values()
        ]
        transition_map = map_from_arrays(lit(list(self.transitions)), array(*roles))
        return array_contains(transition_map[state], role).eqNullSafe(True)

    def segments(self, role: Column, text: Column) -> Column:
        """Build a turn's header, text and closing marker segments, each with a loss flag."""
        header = concat(lit(self.open_turn), self.escaped(role), lit(self.open_text))
        is_loss_role = role.isin(*self.loss_roles)
        parts = [
            (header, lit(False)),
            (self.escaped(text), is_loss_role),
            (lit(self.close_turn), is_loss_role & lit(self.learn_to_stop)),
        ]
        return array(
            *[struct(part.alias("text"), loss.alias("loss")) for part, loss in parts]
        )

    def _controls(self) -> list[str]:
        return [self.open_turn, self.open_text, self.close_turn, *self.reserved]

    def _codes(self) -> list[tuple[str, str]]:
        tokens = [self.escape, *self._controls()]
        return [(token, f"{self.escape}{index};") for index, token in enumerate(tokens)]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    page_turns: int = 256,
) -> DataFrame:
    """Format conversations into one row per page of up to `page_turns` turns. Most fit on one page.

    The columns are the conversation id, `page` (zero-based), `n_turns`, `segments` (structs of
    `text` and a `loss` flag), `text` (the concatenated segments), `faults` (zero-based positions
    in the conversation of turns with invalid transitions) and `state` (the state after the page).

    Each input row is one turn and none are dropped: a duplicate row or unknown role is recorded in
    `faults`, and validation continues from that role. Turns are sorted by `turn` with nulls last,
    with ties broken by role and text. A null role or text is treated as empty.
    """
    if page_turns < 1:
        raise PodiumError("a page needs at least one turn")
    normalized = turns.select(
        col(conv_id).alias("id"),
        col(turn).alias("turn"),
        coalesce(role, lit("")).alias("role"),
        coalesce(text, lit("")).alias("text"),
    )
    sort_keys = [col("turn").asc_nulls_last(), "role", "text"]
    numbered_dfs = number_rows_by_group_size(normalized, ["id"], sort_keys, "number")
    pages = reduce(
        DataFrame.unionByName, [_paginate_turns(df, page_turns) for df in numbered_dfs]
    )

    def apply_transition(acc: Column, turn: Column) -> Column:
        is_allowed = template.allows(acc["state"], turn["role"])
        appended_faults = array_append(acc["faults"], turn["place"])
        faults = when(is_allowed, acc["faults"]).otherwise(appended_faults)
        return struct(turn["role"].alias("state"), faults.alias("faults"))

    initial = struct(
        col("entry").alias("state"), array().cast("array<bigint>").alias("faults")
    )
    segments = transform(
        "turns", lambda turn: template.segments(turn["role"], turn["text"])
    )
    formatted = pages.filter(size("turns") > 0).withColumns(
        {
            "machine": aggregate("turns", initial, apply_transition),
            "segments": flatten(segments),
        }
    )
    return formatted.select(
        col("id").alias(conv_id),
        "page",
        size("turns").cast("bigint").alias("n_turns"),
        "segments",
        array_join("segments.text", "").alias("text"),
        "machine.faults",
        "machine.state",
    )


def validation_aggregates(template: ChatTemplate = ChatTemplate()) -> list[Column]:
    """Return the `first_fault`, `valid` and `complete` aggregates over a conversation's pages."""
    first_fault = F.min(array_min("faults"))
    is_complete = max_by("state", "page").isin(*template.final_states)
    return [
        first_fault.alias("first_fault"),
        first_fault.isNull().alias("valid"),
        is_complete.alias("complete"),
    ]


def parse_turns(
    formatted: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse formatted text back into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        body = substring(turn, len(template.open_turn) + 1, length(turn))
        role, text = (split_part(body, lit(template.open_text), lit(i)) for i in (1, 2))
        return struct(
            template.unescaped(role).alias("role"),
            template.unescaped(text).alias("text"),
        )

    close_pattern = "".join(
        f"\\x{{{ord(character):x}}}" for character in template.close_turn
    )
    return transform(array_remove(split(formatted, close_pattern), ""), parse_turn)


def extract_loss_text(
    segments: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate and unescape the segments that contribute to the loss, with no separator."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return template.unescaped(array_join(loss_segments["text"], ""))


def _paginate_turns(numbered: DataFrame, page_turns: int) -> DataFrame:
    """Group turns into pages, each with its sorted `turns` and its initial state in `entry`."""
    indexed = numbered.withColumn("place", col("number") - 1)
    # Copy each page's last turn to the next page, which uses its role as the initial state.
    current_page, next_turn_page = (
        floor((col("place") + i) / page_turns) for i in (0, 1)
    )
    paged = indexed.withColumn("page", explode(sequence(current_page, next_turn_page)))
    turn_in_page = when(col("page") == current_page, struct("place", "role", "text"))
    return paged.groupBy("id", "page").agg(
        sort_array(collect_list(turn_in_page)).alias("turns"),
        coalesce(
            F.max(when(turn_in_page.isNull(), col("role"))), lit(START_STATE)
        ).alias("entry"),
    )
