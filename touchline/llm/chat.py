"""Build training text from chat logs that record events rather than complete messages.

An event is (conv_id, turn, seq, kind, role, text). The log is partitioned by conversation and sorted
by turn and sequence number. Each turn's events are replayed to reconstruct its final messages, which
are then rendered. The event kinds are:

| kind         | Effect on the turn                                                         |
|--------------|----------------------------------------------------------------------------|
| `message`    | Starts a new message with this role and text                               |
| `delta`      | Appends streamed text to the latest message                                |
| `edit`       | Replaces the text of the latest message                                    |
| `regenerate` | Discards the latest message and restarts it; deltas may follow             |
| `delete`     | Deletes the latest message; only `regenerate` restores it                  |
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_columns
from touchline.llm.batches import map_rows
from touchline.llm.chat_template import ChatTemplate

# Long conversations are split across tasks in blocks of turns. A part is flushed once it reaches PART_CHARS.
TURNS_PER_BLOCK = 256
PART_CHARS = 1 << 20

PART_SCHEMA = "conv_id long, block long, part int, text string, loss_spans array<struct<start:long,end:long>>"
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class Event(NamedTuple):
    conv_id: int | None
    block: int | None
    turn: int | None
    seq: int | None
    kind: str | None
    role: str | None
    text: str


@dataclass
class _PendingMessage:
    role: str
    fragments: list[str]
    withdrawn: bool = False


def events_from_messages(messages: DataFrame) -> DataFrame:
    """Convert complete messages (conv_id, turn, role, text) to an event log with one `message` event per row."""
    return messages.select(
        "conv_id",
        "turn",
        *aliased_columns(seq="bigint(null)", kind="'message'"),
        "role",
        "text",
    )


def format_chats(
    events: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render conversations as (conv_id, block, part, text, loss_spans).

    A typical conversation produces one row. A very long one produces several, to be read in order of
    block (nulls last) and part. `loss_spans` holds the code point ranges of the trained role's text.

    Null turns and sequence numbers sort last, and ties are broken by kind, role and text. Identical
    events with the same non-null sequence number are deduplicated. A null text or role is treated as
    empty, events with an unknown or null kind are ignored, and null conv_ids form one conversation.
    Other columns are ignored. A conversation with no remaining messages produces no rows.
    """

    def format_partition(rows):
        for (conv_id, block), block_events in groupby(
            map(Event._make, rows), key=attrgetter("conv_id", "block")
        ):
            messages = (
                message
                for _, turn in groupby(block_events, key=attrgetter("turn"))
                for message in _replay_events(turn)
            )
            for part, (text, loss_spans) in enumerate(_render(messages, template)):
                yield conv_id, block, part, text, loss_spans

    block = aliased_columns(block=f"turn div {TURNS_PER_BLOCK}")
    event_log = events.select(
        "conv_id",
        *block,
        "turn",
        "seq",
        "kind",
        "role",
        *aliased_columns(text="coalesce(text, '')"),
    )
    sorted_events = event_log.repartition("conv_id", "block").sortWithinPartitions(
        *map(F.asc_nulls_last, Event._fields)
    )
    return map_rows(sorted_events, format_partition, PART_SCHEMA)


def compute_chat_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and digests (`DIGEST_SCHEMA`) by parsing the rendered text.

    Use these to verify that formatting is lossless. `turns_sha256` hashes role, newline, text, newline
    for each turn, and the loss columns cover the unescaped text within the loss mask. SHA-256 must be
    computed sequentially, so all parts of a conversation are streamed through a single task.
    """

    def digest_partition(rows):
        for conv_id, parts in groupby(rows, key=itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, loss_spans in parts:
                formatted_chars += len(text)
                for role, content in template.parse(text):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{content}\n".encode())
                for span in loss_spans:
                    loss_text = template.unescape(text[span["start"] : span["end"]])
                    loss_chars += len(loss_text)
                    loss_hash.update(loss_text.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("block"), "part"
    )
    return map_rows(
        sorted_parts.select("conv_id", "text", "loss_spans"),
        digest_partition,
        DIGEST_SCHEMA,
    )


def _replay_events(events: Iterable[Event]) -> Iterator[tuple[str, str]]:
    """Yield the final (role, text) of each message in a turn. An event with no preceding message starts one."""
    pending, previous = None, None
    for event in events:
        is_duplicate = event == previous and event.seq is not None
        previous = event
        if is_duplicate or event.kind not in (
            "message",
            "delta",
            "edit",
            "regenerate",
            "delete",
        ):
            continue
        if event.kind == "message" or not pending:
            yield from _finalise_message(pending)
            pending = _PendingMessage(event.role or "", [])
        match event.kind:
            case "message" | "delta":
                pending.fragments.append(event.text)
            case "edit":
                pending.fragments = [event.text]
            case "regenerate":
                pending = _PendingMessage(event.role or pending.role, [event.text])
            case "delete":
                pending.withdrawn = True
    yield from _finalise_message(pending)


def _finalise_message(pending: _PendingMessage | None) -> list[tuple[str, str]]:
    return (
        [(pending.role, "".join(pending.fragments))]
        if pending and not pending.withdrawn
        else []
    )


def _render(
    messages: Iterable[tuple[str, str]], template: ChatTemplate
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    fragments, loss_spans, length = [], [], 0
    for role, text in messages:
        prefix, body, suffix = template.render(role, text)
        start = length + len(prefix)
        if role == template.trained_role:
            loss_spans.append((start, start + len(body)))
        fragments += prefix, body, suffix
        length = start + len(body) + len(suffix)
        if length >= PART_CHARS:
            yield "".join(fragments), loss_spans
            fragments, loss_spans, length = [], [], 0
    if fragments:
        yield "".join(fragments), loss_spans
