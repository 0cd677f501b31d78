"""Format conversations as training text that is guaranteed to parse back into the same turns.

Each turn is rendered, parsed and compared with its input. If the round trip fails, the next escape level is tried,
so ordinary text is never modified. Turns are self-delimiting, so this validation can run before any shuffle. Only
built-in column functions are used.

Grammar::

    conversation := turn*
    turn         := opener(role) content closer(role)  |  other_opener content "\\n" content other_closer
    content      := anything but a delimiter; "&#N;" encodes the character with code point N
"""

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    forall,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tabscore.functions.arrays import bind

ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
TURNS_PER_PART = 256

_VERBATIM, _CONTROLS_ESCAPED, _ESCAPES_ESCAPED = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """Opening and closing delimiters per role. Unlisted roles use ``other`` and include their name in the turn."""

    roles: dict[str, tuple[str, str]] = field(default_factory=ROLE_DELIMITERS.copy)
    other: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self):
        reserved = "&#;0123456789\n" + "".join(
            delimiter[1:] for delimiter in self.controls
        )
        if any(
            not delimiter or delimiter[0] in reserved for delimiter in self.controls
        ):
            raise ValueError(
                "a control string must start with a character that no escape or control string contains"
            )
        if any(
            longer.startswith(shorter)
            for shorter, longer in zip(self.controls, self.controls[1:])
        ):
            raise ValueError("no control string may be the beginning of another")
        if len({opener for opener, _ in (*self.roles.values(), self.other)}) <= len(
            self.roles
        ):
            raise ValueError("every role needs an opener of its own")
        if self.trained_role not in self.roles:
            raise ValueError("the trained role needs control strings of its own")

    @property
    def controls(self) -> list[str]:
        return sorted(
            {
                delimiter
                for pair in (*self.roles.values(), self.other)
                for delimiter in pair
            }
        )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn at the lowest escape level that round-trips."""
        expected = array(_turn_struct(role, text))
        candidates = [
            bind(
                self._written(role, text, level),
                lambda rendered: when(self.parse(rendered) == expected, rendered),
            )
            for level in (_VERBATIM, _CONTROLS_ESCAPED, _ESCAPES_ESCAPED)
        ]
        return coalesce(
            *candidates,
            raise_error("a turn does not survive the round trip through its template"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse the ``role`` and ``text`` of each turn. Return null if the input does not match the grammar."""
        delimiter = "(?:" + "|".join(map(re.escape, self.controls)) + ")"

        def parse_turns(raw_turns: Column) -> Column:
            is_full_match = octet_length(concat_ws("", raw_turns)) == octet_length(
                formatted
            )
            parsed = transform(raw_turns, self._parsed_turn)
            return when(
                is_full_match,
                bind(parsed, lambda turns: when(forall(turns, isnotnull), turns)),
            )

        return bind(
            regexp_extract_all(formatted, lit(f"(?s){delimiter}.*?{delimiter}"), 0),
            parse_turns,
        )

    def unescape(self, content: Column) -> Column:
        for character in [
            *sorted({delimiter[0] for delimiter in self.controls}),
            "\n",
            "&",
        ]:
            content = replace(content, lit(_escape(character)), lit(character))
        return content

    def _written(self, role: Column, text: Column, level: int) -> Column:
        content = self._escaped(text, level)
        role_header = concat(self._escaped(role, level, "\n"), lit("\n"))
        opener = concat(lit(self.other[0]), role_header)
        closer = lit(self.other[1])
        for name, (role_opener, role_closer) in self.roles.items():
            opener = when(role == name, role_opener).otherwise(opener)
            closer = when(role == name, role_closer).otherwise(closer)
        return concat(opener, content, closer)

    def _escaped(self, content: Column, level: int, *extra: str) -> Column:
        reserved = ["&#"] * (level >= _ESCAPES_ESCAPED) + [*self.controls, *extra] * (
            level >= _CONTROLS_ESCAPED
        )
        for token in reserved:
            content = replace(content, lit(token), lit(_escape(token[0]) + token[1:]))
        return content

    def _parsed_turn(self, raw_turn: Column) -> Column:
        def match_delimiters(opener: str, closer: str) -> tuple[Column, Column]:
            content = raw_turn.substr(
                lit(len(opener) + 1), F.length(raw_turn) - len(opener + closer)
            )
            return raw_turn.startswith(opener) & raw_turn.endswith(closer), content

        is_other, content = match_delimiters(*self.other)
        lines = split(content, "\n", 2)
        escaped = when(
            is_other & raw_turn.contains("\n"),
            bind(lines, lambda pair: _turn_struct(pair[0], pair[1])),
        )
        for name, delimiters in self.roles.items():
            matches_role, content = match_delimiters(*delimiters)
            escaped = when(matches_role, _turn_struct(lit(name), content)).otherwise(
                escaped
            )
        return bind(escaped, self._unescaped_turn)

    def _unescaped_turn(self, turn: Column) -> Column:
        return when(
            turn.isNotNull(),
            _turn_struct(self.unescape(turn["role"]), self.unescape(turn["text"])),
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``formatted`` text with its ``loss_spans``.

    Loss spans are the code point offsets of the trained role's text. Each conversation is aggregated into numbered
    parts covering ``turns_per_part`` turn numbers, so a very long one does not land in a single task. Concatenating
    the parts yields the full conversation.

    A null role or text is treated as empty, and text is never truncated. Rows with a null ``conv_id`` form one
    conversation. Rows with a null turn number sort last, in the null part. Ties are broken by role, then text, and
    duplicate rows produce duplicate turns. Empty input produces empty output.
    """
    role, text = (
        make_valid_utf8(coalesce(col(name).cast("string"), lit("")))
        for name in ("role", "text")
    )
    df = turns.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
    )
    rendered = df.withColumn(
        "rendered", template.render(col("role"), col("text"))
    ).drop("text")
    rendered = rendered.withColumn("part", _part_index(turns_per_part)).repartition(
        "conv_id", "part"
    )
    length = F.length("rendered")
    is_tied = count("*").over(Window.partitionBy("conv_id", "part", "turn")) > 1
    # Re-parsing the few tied turns is cheaper than shuffling every text twice.
    rendered = rendered.withColumn(
        "tie_break", when(is_tied, template.parse(col("rendered"))[0])
    )
    window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "tie_break"
    )
    with_offsets = rendered.withColumn(
        "end", F.sum(length).over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    opener, closer = template.roles[template.trained_role]
    start = col("end") - length + len(opener)
    end = col("end") - len(closer)
    loss_span = struct(start.alias("start"), end.alias("end"))
    return with_offsets.groupBy("conv_id", "part").agg(
        concat_ws(
            "", sort_array(collect_list(struct("end", "rendered")))["rendered"]
        ).alias("formatted"),
        sort_array(
            collect_list(when(col("role") == template.trained_role, loss_span))
        ).alias("loss_spans"),
    )


def find_multipart_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` of each conversation that may span multiple parts, without reading the text column."""
    return (
        turns.filter(~_part_index(turns_per_part).eqNullSafe(0))
        .select("conv_id")
        .distinct()
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add each part's parsed ``turns`` and its ``loss_text``, the unescaped text covered by the loss spans."""
    text = col("formatted")
    span_texts = transform(
        "loss_spans",
        lambda span: text.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    loss_text = concat_ws("", transform(span_texts, template.unescape))
    return formatted.withColumns(
        {"turns": template.parse(text), "loss_text": loss_text}
    )


def _part_index(turns_per_part: int) -> Column:
    return expr(f"bigint(turn) div {turns_per_part}")


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _escape(character: str) -> str:
    return f"&#{ord(character)};"
