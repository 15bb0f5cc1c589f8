"""Format conversations as training texts with loss masks, validating that each parses back to its source turns."""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.chat_grammar import INSTRUCTION_TEMPLATE, ChatTemplate, Turn
from wickline.operators.joins import look_up
from wickline.operators.numbering import number_rows
from wickline.operators.rows import aggregate, derive
from wickline.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

TURNS_PER_PART = 256

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FORMATTED = pa.struct(
    [
        ("text", pa.string()),
        ("loss_spans", pa.list_(_SPAN)),
        ("escaped_turns", pa.int64()),
    ]
)
_FORMATTED_TYPE = "struct<text string, loss_spans array<struct<start long, end long>>, escaped_turns long>"
_DIGEST_COLUMNS = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    Each row has the formatted ``text``, the ``loss_spans`` covering messages from ``loss_roles`` (in code points,
    end-exclusive), and the number of ``escaped_turns``. A turn is escaped only if it would not otherwise round-trip.

    A conversation with more than ``turns_per_part`` turns is flagged ``is_split`` and spans multiple rows, numbered
    by ``part`` from 0, so that no task has to hold all of it in memory. Concatenating the parts gives the unsplit
    text, and each part carries its own portion of the loss mask.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Rows with a null
    ``turn`` sort last, ties are broken by role and then text, and duplicate rows are kept as separate turns. Other
    columns are ignored.
    """
    turns_df = turns.selectExpr(
        "struct(CAST(conv_id AS long) AS conv_id) AS chat",
        "struct(turn IS NULL AS unnumbered, turn, coalesce(role, '') AS role, coalesce(text, '') AS text) AS said",
    )
    long_chats_df = aggregate(turns_df, ["chat"], n_turns="count(*)").filter(
        F.col("n_turns") > turns_per_part
    )
    turns_df = look_up(turns_df, checkpoint(long_chats_df), ["chat"], spread_by="said")
    # The arrival id only spreads duplicate rows across tasks. They are interchangeable, so the output is unaffected.
    long_chat_turns_df = derive(
        turns_df.filter("n_turns IS NOT NULL"), arrival="monotonically_increasing_id()"
    )
    numbered_df = number_rows(
        checkpoint(long_chat_turns_df), ["chat"], ["said", "arrival"], "place"
    )

    @F.arrow_udf(_FORMATTED_TYPE)
    def render(chats: pa.Array, parts: pa.Array) -> pa.Array:
        rendered = (
            _render(chat.as_py(), part.as_py(), template, loss_roles)
            for chat, part in zip(chats, parts)
        )
        return pa.array(rendered, _FORMATTED)

    def format_parts(parts_df: DataFrame, is_split: bool) -> DataFrame:
        grouped_df = aggregate(
            parts_df, ["chat", "part"], said="sort_array(collect_list(said))"
        )
        rendered_df = grouped_df.withColumn("formatted", render("said", "part"))
        return rendered_df.select(
            "chat.conv_id", "part", F.lit(is_split).alias("is_split"), "formatted.*"
        )

    unsplit_df = format_parts(
        derive(turns_df.filter("n_turns IS NULL"), part="0L"), is_split=False
    )
    return unsplit_df.unionByName(
        format_parts(
            derive(numbered_df, part=f"place DIV {turns_per_part}"), is_split=True
        )
    )


def compute_chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute counts and checksums of each conversation's formatted text and loss mask, to reconcile with the source.

    ``turns_sha256`` hashes each parsed turn's role and text, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of the unescaped text in the loss spans. SHA-256 is sequential, so the
    parts of a split conversation are streamed in order through a single task. Unsplit conversations are not shuffled.
    """
    parts_df = formatted_df.select("conv_id", "part", "is_split", "text", "loss_spans")
    split_df = (
        parts_df.filter("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    digest = partial(_digest_chats, template=template)
    schema = ", ".join(map(" ".join, _DIGEST_COLUMNS.items()))
    return (
        parts_df.filter("NOT is_split")
        .mapInArrow(digest, schema)
        .unionByName(split_df.mapInArrow(digest, schema))
    )


def _render(
    rows: list[dict], part: int, template: ChatTemplate, loss_roles: Collection[str]
) -> tuple:
    """Render and validate one part as a standalone chat, then strip the begin marker unless it is the first part."""
    turns = [Turn(row["role"], row["text"]) for row in rows]
    text, spans, escaped_turns = template.render(turns)
    offset = len(template.begin) if part else 0
    loss_spans = [
        (start - offset, end - offset)
        for (start, end), turn in zip(spans, turns)
        if turn.role in loss_roles
    ]
    return text[offset:], loss_spans, escaped_turns


def _digest_chats(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            col: pa.int64() if dtype == "long" else pa.string()
            for col, dtype in _DIGEST_COLUMNS.items()
        }
    )
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    digests = (
        (conv_id, *_digest(parts, template))
        for conv_id, parts in groupby(rows, lambda row: row["conv_id"])
    )
    while chunk := list(islice(digests, 1000)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def _digest(parts: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        text = part["text"]
        turns = template.parse(template.begin + text if part["part"] else text)
        if None in turns:
            raise ValueError(
                f"conversation {part['conv_id']} does not follow the template"
            )
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
