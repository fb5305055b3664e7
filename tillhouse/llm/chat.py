"""Reconstruct conversations from chat event logs and render them for training.

A log has one row per event: `conv_id`, `seq` (its order within the conversation), `turn` (the
message it applies to), `kind`, `role` and `text`. The event kinds are:

- `message` starts a turn with a role and optional initial text,
- `delta` appends streamed text to the turn,
- `edit` replaces its text, and `regenerate` restarts its text; both discard all later turns,
- `delete` removes only that turn.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import TABLE_BYTES, arrow_schema, as_table, store
from tillhouse.llm.texts import SPANS_SCHEMA
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import number_rows_per_key

_REWIND_KINDS = ("edit", "regenerate")
_EVENT_KINDS = ("message", "delta", *_REWIND_KINDS, "delete")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `separator`, text, `closing` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each marker. Escaped text therefore never contains a marker, and unescaping is lossless.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if len(set(self._markers)) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in self._markers
        ):
            raise ValueError("markers must be three different names in angle brackets")

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escape(self, text: str) -> str:
        """Escape backslashes and template markers in `text`."""
        text = text.replace("\\", "\\\\")
        for marker in self._markers:
            text = text.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return text

    def unescape(self, text: str) -> str:
        """Undo `escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the (role, text) turns as one string, plus the code point spans of the trained roles' texts."""
        chunks, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role) + self.separator
            body = self.escape(text)
            if role in self.trained_roles and body:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            chunks.append(f"{header}{body}{self.closing}\n")
            offset += len(chunks[-1])
        return "".join(chunks), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a string produced by `render` back into (role, text) turns."""
        turns = (
            turn.removeprefix(self.opening)
            for turn in formatted.split(f"{self.closing}\n")[:-1]
        )
        return [
            tuple(self.unescape(field) for field in turn.split(self.separator))
            for turn in turns
        ]


def format_chats(
    events: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 256
) -> DataFrame:
    """Replay each conversation's events in order and render its final messages.

    Returns `conv_id`, `part`, `n_turns`, `formatted` and `loss_spans`. Each part covers `part_turns` turn
    numbers, so that no conversation is too large for a task. Typical conversations fit in one part; the
    parts of a longer one can be concatenated in order. Parts with no remaining messages produce no row.

    Exact duplicate events are applied once. Ties on `seq` are broken by turn, kind (in the order listed
    above), role and text, and a null `seq` sorts first. Null texts and roles are treated as empty, null
    `conv_id` values form one conversation, and a null `turn` sorts last. Unknown event kinds, text for a
    turn that is not open, and extra columns are ignored.
    """
    kind_index = F.array_position(F.lit(list(_EVENT_KINDS)), F.col("kind")) - 1
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    log_df = events.select(
        "conv_id",
        F.call_function("div", turn, F.lit(part_turns)).alias("part"),
        F.coalesce(F.col("seq").cast("bigint"), F.lit(-(2**63))).alias("seq"),
        turn.alias("turn"),
        kind_index.alias("kind"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    ).filter("kind >= 0")
    sorted_df = (
        _drop_superseded_events(log_df)
        .repartition("conv_id", "part")
        .sortWithinPartitions(*log_df.columns)
    )

    id_type = events.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, part bigint, n_turns bigint, formatted string, loss_spans {SPANS_SCHEMA}"
    pa_schema = arrow_schema(schema)

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        buffer, remaining_capacity = [], TABLE_BYTES
        for key, part_events in groupby(rows, itemgetter(0, 1)):
            if turns := _replay_events(part_events):
                formatted, spans = template.render(turns)
                buffer.append((*key, len(turns), formatted, spans))
                remaining_capacity -= len(formatted)
            if remaining_capacity <= 0:
                yield from as_table(list(zip(*buffer)), pa_schema).to_batches()
                buffer, remaining_capacity = [], TABLE_BYTES
        if buffer:
            yield from as_table(list(zip(*buffer)), pa_schema).to_batches()

    return sorted_df.mapInArrow(render_partition, schema)


def _drop_superseded_events(log_df: DataFrame) -> DataFrame:
    """Drop events superseded by a later edit or regeneration in an earlier part."""
    rewind_seq = F.when(
        F.col("kind").isin([_EVENT_KINDS.index(kind) for kind in _REWIND_KINDS]),
        F.col("seq"),
    )
    parts_df = store(
        log_df.groupBy("conv_id", "part").agg(F.max(rewind_seq).alias("rewound"))
    )
    rewinds_df = number_rows_per_key(
        parts_df,
        ["conv_id"],
        ["part"],
        "number",
        {"rewound": (F.max, F.col("rewound"))},
    )
    cutoffs_df = store(rewinds_df.dropna(subset="rewound").drop("number"))
    is_current = F.isnull("rewound") | (F.col("seq") >= F.col("rewound"))
    return (
        lookup_join(log_df, cutoffs_df, "conv_id", "part")
        .filter(is_current)
        .drop("rewound")
    )


def _replay_events(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """Apply sorted events and return the role and text of each remaining turn."""
    messages: dict[int, tuple[str, list[str]]] = {}
    for (*_, turn, kind_index, role, text), _ in groupby(events):
        kind = _EVENT_KINDS[kind_index]
        if kind in _REWIND_KINDS:
            messages = {
                message_turn: message
                for message_turn, message in messages.items()
                if message_turn <= turn
            }
        if kind == "message":
            messages[turn] = role, []
        elif kind == "delete":
            messages.pop(turn, None)
        if turn in messages:
            _, chunks = messages[turn]
            if kind in _REWIND_KINDS:
                chunks.clear()
            chunks.append(text)
    return [(role, "".join(chunks)) for _, (role, chunks) in sorted(messages.items())]
