"""Format reply trees as training text with a loss mask, using only built-in DataFrame functions."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.limits import BROADCAST_ROWS
from habitlens.llm.columns import evaluate_once
from habitlens.llm.corpus import coalesce_to_empty
from habitlens.llm.joins import salted_join
from habitlens.llm.reply_trees import MESSAGE_KEY, select_top_branches
from habitlens.runtime import broadcast_if_small


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``open_role``, the role, ``open_text``, the text and ``close_turn``.

    Messages must not be able to inject these markers or the ``reserved`` markers of other templates. Escaping inserts
    a backslash after the first character of each marker, even if it is already escaped, so it is reversible and
    leaves all other text unchanged.
    """

    open_role: str = "<|role|>"
    open_text: str = "<|text|>"
    close_turn: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        markers = self.marks
        if min(map(len, markers)) < 2 or sum(
            a.startswith(b) for a in markers for b in markers
        ) > len(markers):
            raise ValueError(
                "Each mark needs two characters, and none may start with another."
            )
        if any(
            "\\" in marker or other[0] in marker[1:]
            for marker in markers
            for other in markers
        ):
            raise ValueError(
                "A mark may hold no backslash, and the first character of a mark only at its start."
            )

    @property
    def marks(self) -> tuple[str, ...]:
        """All control markers, including reserved ones."""
        return self.open_role, self.open_text, self.close_turn, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control markers in the text."""
        return F.regexp_replace(text, self._first_characters(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, self._first_characters(r"\\+") + r"\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                F.split_part(turn, F.lit(self.open_text), F.lit(part))
                for part in (1, 2)
            )
            role = F.substr(role, F.lit(len(self.open_role) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.close_turn}\E"), ""),
            parse_turn,
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text covered by each loss span.

        Spans are sliced from fixed-width UTF-32, since with UTF-8 Spark would scan the conversation for every span.
        """

        def extract_span(utf32: Column, span: Column) -> Column:
            span_bytes = F.substring(
                utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
            )
            return self.unescape(
                F.decode(F.concat(F.lit(BOM_UTF32_BE), span_bytes), "UTF-32")
            )

        return evaluate_once(
            F.encode(formatted, "UTF-32"),
            lambda utf32: F.transform(loss_spans, lambda s: extract_span(utf32, s)),
        )

    def _first_characters(self, escape_pattern: str) -> str:
        return (
            "("
            + "|".join(
                rf"\Q{marker[0]}\E(?={escape_pattern}\Q{marker[1:]}\E)"
                for marker in self.marks
            )
            + ")"
        )


def format_reply_trees(
    messages: DataFrame,
    n_branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Return one row per selected branch: ``conv_id``, ``branch``, ``score``, ``formatted`` and ``loss_spans``.

    ``messages`` needs ``role`` and ``text`` plus the input columns of :func:`select_top_branches`, which documents
    branch selection and the handling of malformed rows. Loss spans (code points, end exclusive) cover only the text
    of ``loss_role`` turns. A null role or text is treated as empty. Rows with the same IDs are deduplicated by taking
    the minimum ``(role, text)``.

    Each row must fit in a task's memory. Set ``turns_per_part`` to split a branch into rows of that many turns,
    numbered by ``part`` and built by separate tasks. The parts concatenate to the full branch text, and spans are
    relative to the start of their part.
    """
    content = F.min(
        F.struct(coalesce_to_empty("role"), coalesce_to_empty("text"))
    ).alias("content")
    contents = (
        messages.groupBy(*MESSAGE_KEY).agg(content).select(*MESSAGE_KEY, "content.*")
    )
    turns = _join_contents(
        select_top_branches(messages, n_branches), contents, n_branches
    )
    return _format_by_part(
        turns, turns_per_part, lambda part: _format_branches(part, template, loss_role)
    )


def format_turn_log(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format linear conversations (``conv_id``, ``turn``, ``role``, ``text``) like :func:`format_reply_trees`.

    Every row is a message, including duplicates. Null turns sort last; ties are broken by role and text.
    Parts are assigned by ``turn`` value, and a null turn gets a null part. The text is shuffled only once.
    """
    return _format_by_part(
        turns,
        turns_per_part,
        lambda part: _format_branches(_build_log_branches(part), template, loss_role),
    )


def _format_by_part(
    turns: DataFrame,
    turns_per_part: int | None,
    format_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Format each part as a separate conversation."""
    if turns_per_part is None:
        return format_fn(turns)
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn.")
    part_key = F.struct(
        "conv_id", F.floor(F.col("turn") / turns_per_part).alias("part")
    )
    formatted = format_fn(
        turns.dropna(subset="conv_id").withColumn("conv_id", part_key)
    )
    return formatted.select("conv_id.*", *formatted.columns[1:])


def _build_log_branches(turns: DataFrame) -> DataFrame:
    """Build each conversation's linear branch from its row count, reading the text only once branches are known."""
    chains = (
        turns.groupBy("conv_id")
        .count()
        .withColumn("message_id", F.explode(F.sequence(F.lit(1), "count")))
    )
    members = select_top_branches(
        chains.withColumns(
            {"parent_id": F.nullifzero(F.col("message_id") - 1), "score": F.lit(0)}
        )
    )
    log_rows = turns.select(
        "conv_id",
        F.col("turn").alias("logged_turn"),
        coalesce_to_empty("role"),
        coalesce_to_empty("text"),
    )
    return _join_log_contents(members, log_rows)


def _join_log_contents(members: DataFrame, log_rows: DataFrame) -> DataFrame:
    """Number the log rows within each conversation and join each to the branch member with that message ID."""
    conv_window = Window.partitionBy("conv_id")
    sort_keys = (F.asc_nulls_last("logged_turn"), "role", "text")
    if members.count() <= BROADCAST_ROWS.of(members.sparkSession):
        row_number = F.row_number().over(conv_window.orderBy(*sort_keys)).cast("long")
        return log_rows.withColumn("message_id", row_number).join(
            F.broadcast(members), list(MESSAGE_KEY)
        )

    # A join would shuffle the text by message and then back. Union and aggregate instead to reuse the window's shuffle.
    combined = log_rows.unionByName(members, allowMissingColumns=True)
    row_number = F.row_number().over(
        conv_window.orderBy(F.asc_nulls_first("message_id"), *sort_keys)
    )
    grouped = combined.withColumn(
        "message_id", F.coalesce("message_id", row_number)
    ).groupBy(*MESSAGE_KEY)
    agg_exprs = (
        F.max(name).alias(name) for name in ("branch", "score", "turn", "role", "text")
    )
    return grouped.agg(*agg_exprs).filter(F.col("branch").isNotNull())


def _join_contents(
    members: DataFrame, contents: DataFrame, n_branches: int | None
) -> DataFrame:
    """Join message contents to branch members.

    A message appears in at most ``n_branches`` branches. Without that limit, the root of a large tree is a hot key,
    so the join is salted.
    """
    if n_branches is None:
        return salted_join(
            members, contents, MESSAGE_KEY, spread_by="branch", how="inner"
        )
    return contents.join(
        broadcast_if_small(members, members.count()), list(MESSAGE_KEY)
    )


def _format_branches(
    turns: DataFrame, template: ChatTemplate, loss_role: str
) -> DataFrame:
    header = F.concat(
        F.lit(template.open_role),
        template.escape(F.col("role")),
        F.lit(template.open_text),
    )
    turns = turns.withColumns({"head": header, "text": template.escape(F.col("text"))})
    turn_text = F.concat("head", "text", F.lit(template.close_turn))
    cumulative_length = F.sum(F.length(turn_text)).over(
        Window.partitionBy("conv_id", "branch").orderBy("turn")
    )
    turns = turns.withColumn(
        "end", (cumulative_length - len(template.close_turn)).cast("int")
    )

    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", turn_text.alias("piece")))
    )
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    return turns.groupBy("conv_id", "branch").agg(
        F.first("score").alias("score"),
        F.array_join(sorted_turns["piece"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == loss_role, span))).alias(
            "loss_spans"
        ),
    )
