"""Format conversations as training examples: text, token ids, and an offset-aligned loss mask.

Each conversation is rendered in full and encoded once. Turns and tokens are both sorted spans of
the rendered text, so binary search finds the tokens that contribute to the loss. Markers are
encoded as separate tokens, so no token crosses a turn boundary.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from tillhouse.llm.batches import (
    sizes_to_offsets,
    get_lengths,
    limit_arrow_batch_size,
    to_list_array,
    to_struct_array,
    sanitise_text,
)
from tillhouse.llm.offsets import (
    SPLIT_PATTERN,
    SpanEncoder,
    load_span_encoder,
    special_tokens,
)
from tillhouse.operators.joins import choose_join_strategy
from tillhouse.operators.ordering import with_position
from tillhouse.session import checkpoint

ESCAPE = "\\"

_EXAMPLE_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "token_starts": pa.list_(pa.int32()),
        "token_stops": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
    }
)
_ROW_BATCH_SIZE = 128
_DIGEST_BATCH_SIZE = 4096

# A (role, text) pair.
Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``begin``, role, ``separator``, text, ``end``.

    Markers and ``reserved`` strings inside a role or text are escaped with a backslash after their
    first character, and backslashes are doubled. The loss covers the texts of ``learned_roles``,
    and with ``learn_end`` also their end markers, which teaches a model to stop.
    """

    begin: str = "<s>"
    separator: str = "<|sep|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False

    def __post_init__(self):
        suffix_chars = {char for control in self.controls for char in control[1:]}
        for control in self.controls:
            if len(control) < 2 or ESCAPE in control or control[0] in suffix_chars:
                raise ValueError(
                    f"{control!r} cannot be escaped: a control string needs two characters, no "
                    "backslash, and a first character that is inside no control string."
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.begin, self.separator, self.end

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        patterns = [
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in (ESCAPE, *self.controls)
        ]
        return re.compile("|".join(patterns))

    @cached_property
    def _turn(self) -> re.Pattern:
        return re.compile("(.*?)".join(map(re.escape, self.markers)), re.DOTALL)

    def escape(self, text: str) -> str:
        return self._needs_escape.sub(lambda match: match[0] + ESCAPE, text)

    def unescape(self, text: str) -> str:
        return (
            re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if ESCAPE in text else text
        )

    def render(self, turns: Iterable[Turn]) -> tuple[str, np.ndarray]:
        """Return the rendered text and its sorted loss spans, as code point offsets."""
        pieces, spans, length = [], [], 0
        for role, text in turns:
            header = self.begin + self.escape(role) + self.separator
            pieces.append(header + self.escape(text) + self.end)
            start = length + len(header)
            length = length + len(pieces[-1])
            if role in self.learned_roles:
                spans.append(
                    (start, length if self.learn_end else length - len(self.end))
                )
        return "".join(pieces), np.array(spans, np.int64).reshape(-1, 2)

    def parse(self, rendered: str) -> list[Turn]:
        """Parse the text produced by :meth:`render` back into turns."""
        turns = self._turn.findall(rendered)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Build one example per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example has ``text``, ``token_ids``, their offsets ``token_starts`` and ``token_stops``, and
    ``loss_mask``. A conversation longer than ``max_turns`` is flagged ``is_split`` and split into
    consecutive parts, numbered by ``part``, that separate tasks can process. As no token crosses a
    marker, concatenating the parts' tokens gives exactly the tokens of the full conversation.

    The tokenizer is a ``.json`` file from the tokenizers library, or a ``.tiktoken`` rank file with
    its ``split_pattern``.

    Turns are ordered by number (nulls last), then by role and text; duplicate rows are kept. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Texts are never truncated. Other columns are ignored.
    """
    limit_arrow_batch_size(turns.sparkSession)
    path = Path(tokenizer_path)
    tokenizer_spec = path.suffix, path.read_bytes()
    if unreserved := special_tokens(*tokenizer_spec) - set(template.controls):
        raise ValueError(
            f"The template must reserve the special tokens {sorted(unreserved)}."
        )
    tokenizer = turns.sparkSession.sparkContext.broadcast(tokenizer_spec)

    @F.arrow_udf(from_arrow_schema(_EXAMPLE_SCHEMA))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_span_encoder(*tokenizer.value, template.markers, split_pattern)
        for conversations in _split_batches(batches):
            yield _build_examples(conversations, template, encoder)

    parts = _group_turns(turns, max_turns).withColumn("example", encode("turns"))
    return parts.select("key.conv_id", "part", "is_split", "example.*")


def _group_turns(turns: DataFrame, max_turns: int) -> DataFrame:
    """Collect a sorted ``turns`` array for each ``key`` and ``part``."""
    turn_struct = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitise_text("role").alias("role"),
        sanitise_text("text").alias("text"),
    )
    keyed = turns.select(F.struct("conv_id").alias("key"), turn_struct.alias("said"))
    oversized = checkpoint(
        keyed.groupBy("key").count().where(F.col("count") > max_turns).select("key")
    )
    sorted_turns = F.sort_array(F.collect_list("said")).alias("turns")

    def group_unsplit(conversations: DataFrame) -> DataFrame:
        grouped = conversations.groupBy("key").agg(sorted_turns)
        return grouped.withColumns(
            {"part": F.lit(0).cast("long"), "is_split": F.lit(False)}
        )

    if oversized.isEmpty():
        return group_unsplit(keyed)
    join = choose_join_strategy(oversized)
    numbered = with_position(
        join(keyed, oversized, ["key"], "left_semi"), ["said"], within=["key"]
    )
    parts = numbered.groupBy(
        "key", F.expr(f"(position - 1) div {max_turns} AS part")
    ).agg(sorted_turns)
    unsplit = group_unsplit(join(keyed, oversized, ["key"], "left_anti"))
    return unsplit.unionByName(parts.withColumn("is_split", F.lit(True)))


def _split_batches(batches: Iterator) -> Iterator:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield batch.slice(start, _ROW_BATCH_SIZE)


def _build_examples(
    conversations: pa.Array, template: ChatTemplate, encoder: SpanEncoder
) -> pa.Array:
    """Render and encode a batch, using batch-wide offsets to compute all loss masks at once."""
    flat_turns = conversations.flatten()
    turns = zip(
        *[
            flat_turns.field(name).to_numpy(zero_copy_only=False)
            for name in ("role", "text")
        ]
    )
    turn_counts = conversations.value_lengths().to_numpy()
    texts, spans = zip(
        *[template.render(islice(turns, count)) for count in turn_counts]
    )
    tokens = encoder(texts)

    text_offsets = sizes_to_offsets(get_lengths(texts))[:-1]
    loss_spans = (
        np.concatenate(spans) + np.repeat(text_offsets, get_lengths(spans))[:, None]
    )
    shifts = np.repeat(text_offsets, tokens.counts)
    mask = token_overlap_mask(tokens.starts + shifts, tokens.stops + shifts, loss_spans)
    return to_struct_array(
        text=pa.array(texts, pa.string()),
        token_ids=to_list_array(tokens.ids, tokens.counts),
        token_starts=to_list_array(tokens.starts, tokens.counts),
        token_stops=to_list_array(tokens.stops, tokens.counts),
        loss_mask=to_list_array(mask, tokens.counts),
    )


def token_overlap_mask(
    starts: np.ndarray, stops: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Flag the tokens that overlap any span. Both must be sorted, and spans must be disjoint."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    start_idx = np.searchsorted(stops, spans[:, 0], side="right")
    stop_idx = np.searchsorted(starts, spans[:, 1], side="left")
    opened, closed = [
        np.bincount(idx, minlength=len(starts) + 1) for idx in (start_idx, stop_idx)
    ]
    return np.cumsum(opened - closed)[:-1] > 0


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests of the text and mask per ``conv_id``, from the examples alone.

    ``turns_sha256`` hashes the role, a line feed, the text and a line feed of every parsed turn.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask. Split
    conversations are hashed incrementally, part by part; only their rows are shuffled.
    """
    examples = examples.drop("token_ids")
    split_df = examples.where("is_split").repartition("conv_id")
    split_df = split_df.sortWithinPartitions("conv_id", "part")
    schema = _DIGEST_SCHEMA.insert(
        0, pa.field("conv_id", to_arrow_type(split_df.schema["conv_id"].dataType))
    )

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part for batch in _split_batches(batches) for part in _iter_parts(batch)
        )
        digests = (
            {"conv_id": conv_id, **_compute_digest(conv_parts, template)}
            for conv_id, conv_parts in groupby(parts, key=attrgetter("conv_id"))
        )
        while rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        examples.where("NOT is_split")
        .union(split_df)
        .mapInArrow(digest_batches, from_arrow_schema(schema))
    )


@dataclass
class _ExamplePart:
    """Audit input for one example. ``masked`` holds the text of each contiguous loss mask run."""

    conv_id: object
    text: str
    masked: list[str]
    n_tokens: int
    loss_tokens: int


def _iter_parts(examples: pa.RecordBatch) -> Iterator[_ExamplePart]:
    starts, stops, mask = [
        examples[name].flatten().to_numpy(zero_copy_only=False)
        for name in ("token_starts", "token_stops", "loss_mask")
    ]
    n_tokens = examples["loss_mask"].value_lengths().to_numpy()
    row_offsets = sizes_to_offsets(n_tokens)
    edges = np.diff(mask, prepend=False, append=False)
    edges[row_offsets] = True
    first_idx = np.flatnonzero(mask & edges[:-1])
    last_idx = np.flatnonzero(mask & edges[1:])
    runs = map(slice, starts[first_idx].tolist(), stops[last_idx].tolist())
    run_offsets = np.searchsorted(first_idx, row_offsets)

    texts = examples["text"].to_numpy(zero_copy_only=False)
    masked = [
        [text[run] for run in islice(runs, n)]
        for text, n in zip(texts, np.diff(run_offsets))
    ]
    loss_tokens = np.diff(sizes_to_offsets(last_idx + 1 - first_idx)[run_offsets])
    conv_ids = examples["conv_id"].to_pylist()
    return map(
        _ExamplePart, conv_ids, texts, masked, n_tokens.tolist(), loss_tokens.tolist()
    )


def _compute_digest(parts: Iterable[_ExamplePart], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter()
    for part in parts:
        turns = template.parse(part.text)
        loss_text = "".join(map(template.unescape, part.masked))
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        totals.update(
            n_turns=len(turns),
            loss_chars=len(loss_text),
            formatted_chars=len(part.text),
            n_tokens=part.n_tokens,
            loss_tokens=part.loss_tokens,
        )
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
