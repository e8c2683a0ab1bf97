"""Render chat turns as training text with a loss mask, and parse both back, in native Spark.

Special tokens start with `<|`. Message text is escaped by inserting a backslash before the pipe in
`<|`, `<\\|` and so on. This prevents turn injection, leaves ordinary text unchanged and is
reversible.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placemill.llm.rows import bind, with_struct_fields


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `before_role`, the percent-encoded role, `after_role`, the text, then `end`."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"

    def __post_init__(self) -> None:
        if not (self.end.startswith("<|") and self.after_role.startswith(("<|", "\n"))):
            raise ValueError(
                "a turn must end in a control string, a role in one or a line feed"
            )


def render_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render each row's `turns` as `text`, and add `loss_spans` for the texts of `trained_roles`.

    Spans are half-open (start, end) offsets in code points; an empty text has an empty span. Null
    roles and texts are treated as empty. Empty `turns` produce an empty string, and null `turns`
    produce nulls. Long turns are not truncated. Duplicates are preserved, empty input returns no
    rows, and new columns overwrite existing columns with the same names.
    """

    def build_segment(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        header = F.concat(
            F.lit(template.before_role), F.url_encode(role), F.lit(template.after_role)
        )
        is_trained = role.isin(*trained_roles)
        return F.struct(
            header.alias("head"),
            _escape(text).alias("body"),
            is_trained.alias("trained"),
        )

    def render_segment(segment: Column) -> Column:
        return F.concat(segment["head"], segment["body"], F.lit(template.end))

    def compute_loss_span(segment: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.end)
        start = end - F.length(segment["body"])
        return F.when(
            segment["trained"], F.struct(start.alias("start"), end.alias("end"))
        )

    def assemble_chat(segments: Column) -> Column:
        texts = F.transform(segments, render_segment)
        end_offsets = _prefix_sums(F.transform(texts, lambda text: F.length(text)))
        spans = F.array_compact(F.zip_with(segments, end_offsets, compute_loss_span))
        return F.struct(
            F.array_join(texts, "").alias("text"), spans.alias("loss_spans")
        )

    return with_struct_fields(
        chats, bind(F.transform("turns", build_segment), assemble_chat)
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse `text` produced by `render_chats` back into (role, text) turns."""

    def parse_turn(segment: Column) -> Column:
        role_and_text = F.substr(segment, F.lit(len(template.before_role) + 1))
        parts = F.split(role_and_text, _quote_regex(template.after_role), 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, _quote_regex(template.end)), ""), parse_turn
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the unescaped substring for each span in `spans`."""

    def extract_span(encoded: Column, span: Column) -> Column:
        # Include the preceding character so the span's first is never read as a byte order mark.
        span_bytes = F.substring(
            encoded, 4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
        )
        return _unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    # UTF-32 uses four bytes per code point, so slicing doesn't have to scan from the start.
    return bind(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(spans, lambda s: extract_span(encoded, s)),
    )


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with an O(n log n) Hillis-Steele scan; array appends would be O(n^2)."""

    def apply_scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.nvl(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.size(values) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, apply_scan_step)

    return bind(numbers.cast("array<int>"), scan)
