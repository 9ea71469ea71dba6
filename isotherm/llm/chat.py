"""Convert reply trees into formatted conversations with a loss mask, using built-in functions.

Paths are computed by pointer jumping, so a tree of depth d takes log2(d) self-joins. The joins
carry only ids and running sums rather than growing arrays, and only the selected paths are expanded
into messages. Message text is joined in last, when it is shuffled to the task that formats it.
"""

import re
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.columns import text_or_empty
from isotherm.operators.picks import last_by
from isotherm.session import task_count
from isotherm.workspace import stored

_MESSAGE_KEY = ["tree", "message_id"]
_PATH_COLUMNS = ["tree", "branch", "leaf_id", "score"]
_LAST_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `open_turn`, `open_role`, role, `close_role`, text, `close_turn`.

    Roles and text are escaped by inserting a backslash after the first character of every control
    string and after every backslash. This is reversible and keeps content from being parsed as a
    control string.
    """

    open_turn: str = "<s>"
    open_role: str = "[INST]"
    close_role: str = "[/INST]"
    close_turn: str = "</s>"

    def __post_init__(self):
        controls = astuple(self)
        start_chars = {"\\"} | {control[:1] for control in controls}
        if any(
            len(c) < 2 or c[0] == "\\" or start_chars & set(c[1:]) for c in controls
        ):
            raise ValueError(
                "A character that starts a control string must not recur in any"
            )

    def escape(self, text: Column) -> Column:
        patterns = (f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in astuple(self))
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs."""

        def parse_turn(turn: Column) -> Column:
            header, text = (
                F.substring_index(turn, self.close_role, side) for side in (1, -1)
            )
            role = F.substring_index(header, self.open_role, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.split(formatted, re.escape(self.close_turn))
        return F.transform(F.filter(turns, lambda part: part != ""), parse_turn)

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss spans, concatenated and unescaped."""

        def extract_spans(data: Column) -> Column:
            return F.transform(
                spans, lambda span: F.substring(data, span.start + 1, span.length)
            )

        # Wrap the text in a one-element array so it is cast to binary once, not once per span.
        segments = F.transform(F.array(formatted.cast("binary")), extract_spans)[0]
        return self.unescape(F.array_join(segments.cast("array<string>"), ""))


@dataclass(frozen=True)
class ReplyTrees:
    """Reply trees, split into parent `links` (one row per message) and message `texts`.

    A null role or text is treated as empty, and a null tree id is a valid key. Input columns
    other than the documented ones are ignored.
    """

    links: DataFrame
    texts: DataFrame

    @classmethod
    def of_messages(cls, messages: DataFrame) -> "ReplyTrees":
        """Build trees from `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`.

        Messages are deduplicated by id within each tree, keeping the highest score. Null and NaN
        scores are treated as 0. Rows with a null `message_id` are dropped.
        """
        score = F.coalesce(
            F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        )
        normalized = messages.filter(F.isnotnull("message_id")).select(
            F.struct("tree_id").alias("tree"),
            "message_id",
            "parent_id",
            score.alias("score"),
            text_or_empty("role").alias("role"),
            text_or_empty().alias("text"),
        )
        order_columns = ["score", "parent_id"]
        links = last_by(normalized.drop("role", "text"), _MESSAGE_KEY, order_columns)
        return cls(
            links, last_by(normalized, _MESSAGE_KEY, order_columns).drop(*order_columns)
        )

    @classmethod
    def of_turns(cls, turns: DataFrame) -> "ReplyTrees":
        """Build linear reply chains from `conv_id`, `turn`, `role` and `text`.

        All rows are kept. Rows in the same turn are ordered by role and text; null turns and roles
        sort last.
        """
        texts = turns.select(
            F.struct(F.col("conv_id").alias("tree_id")).alias("tree"),
            F.coalesce(F.col("turn").cast("bigint"), F.lit(_LAST_TURN)).alias(
                "message_id"
            ),
            "role",
            text_or_empty().alias("text"),
        )
        previous_id = F.lag("message_id").over(
            Window.partitionBy("tree").orderBy("message_id")
        )
        links = texts.select(*_MESSAGE_KEY).distinct()
        return cls(
            links.withColumns({"parent_id": previous_id, "score": F.lit(0.0)}), texts
        )


def format_reply_trees(
    trees: ReplyTrees,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
    loss_role: str = "assistant",
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each tree, or all paths if None.

    Returns `tree_id`, `branch` (1 is the best), `leaf_id`, `score`, `formatted` and `loss_spans`.
    The spans locate the `loss_role` texts in `formatted` as zero-based UTF-8 byte ranges. Paths
    are ranked by mean message score, with ties broken by longer path, then lower leaf id.

    A message with a null or unknown parent is a root. Messages in a cycle and their descendants
    are excluded.
    """
    nodes = stored(trees.links, "replies")
    paths, jump_tables = _compute_root_paths(nodes)
    parents = nodes.select("tree", F.col("parent_id").alias("message_id")).distinct()
    leaves = paths.join(parents.hint("merge"), _MESSAGE_KEY, "left_anti")
    path_messages = stored(
        _expand_path_messages(_select_top_leaves(leaves, branches), jump_tables),
        "path-members",
    )
    return _format_conversations(
        _join_path_texts(trees.texts, path_messages, _find_skewed_trees(nodes)),
        template,
        loss_role,
    )


def _compute_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's root path length (`turns`) and score sum (`total`), plus jump tables.

    Jump table k maps a message to its ancestor 2**k levels up (`above`). Both sides of each join
    are read directly from stored tables, so adaptive query execution can split the skewed
    partitions caused by messages with many replies.
    """
    pending = nodes.select(
        *_MESSAGE_KEY,
        F.col("parent_id").alias("above"),
        F.lit(1).cast("bigint").alias("turns"),
        F.col("score").alias("total"),
    )
    resolved = []
    jump_tables = []
    pending_count = None
    while True:
        resolved.append(pending.filter(F.isnull("above")))
        pending = pending.filter(F.isnotnull("above"))
        previous_count = pending_count
        pending_count = pending.count()
        # If an iteration resolves no paths, all remaining paths lead into cycles.
        if pending_count in (0, previous_count):
            return reduce(DataFrame.union, resolved), jump_tables
        jump_tables.append(pending.select(*_MESSAGE_KEY, "above"))
        ancestors = reduce(DataFrame.union, resolved, pending)
        ancestors = ancestors.toDF(
            "tree", "above", "further", "more_turns", "more_total"
        )
        extended_paths = pending.join(
            ancestors.hint("merge"), ["tree", "above"], "left"
        ).select(
            *_MESSAGE_KEY,
            F.col("further").alias("above"),
            (F.col("turns") + F.coalesce("more_turns", F.lit(0))).alias("turns"),
            (F.col("total") + F.coalesce("more_total", F.lit(0.0))).alias("total"),
        )
        pending = stored(extended_paths, "reply-paths")


def _select_top_leaves(leaves: DataFrame, branches: int | None) -> DataFrame:
    """Keep the top leaves per tree. The rank filter lets Spark prune rows before the shuffle."""
    scored = leaves.withColumns(
        {"score": F.expr("total / turns"), "leaf_id": F.col("message_id")}
    )
    rank_window = Window.partitionBy("tree").orderBy(
        F.desc("score"), F.desc("turns"), "leaf_id"
    )
    ranked = scored.withColumn("branch", F.row_number().over(rank_window))
    return ranked if branches is None else ranked.filter(F.col("branch") <= branches)


def _expand_path_messages(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each path into one row per message, with a one-based `position`.

    Jump tables are applied from the longest jump to the shortest. A path enters at the longest
    jump that fits its length, so a few deep trees do not force all others through extra joins.
    """
    path_ends = stored(
        leaves.select(*_PATH_COLUMNS, "message_id", F.col("turns").alias("position")),
        "leaves",
    )
    path_messages = path_ends.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        step, position = 2**level, F.col("position")
        path_messages = path_messages.union(
            path_ends.filter(position.between(step + 1, 2 * step))
        )
        ancestor = F.struct(
            F.col("above").alias("message_id"), (position - step).alias("position")
        )
        pair = F.array(F.struct("message_id", "position"), ancestor)
        expanded = path_messages.join(
            jump_table.hint("merge"), _MESSAGE_KEY, "left"
        ).select(*_PATH_COLUMNS, F.inline(pair))
        path_messages = expanded.filter("position > 0")
    return path_messages.union(path_ends.filter("position = 1"))


def _find_skewed_trees(nodes: DataFrame) -> DataFrame:
    """Return trees with more messages than the per-task average (always fewer trees than tasks)."""
    rows_per_task = nodes.count() / task_count(nodes.sparkSession)
    return (
        nodes.groupBy("tree")
        .count()
        .filter(F.col("count") > rows_per_task)
        .select("tree")
    )


def _join_path_texts(
    texts: DataFrame, path_messages: DataFrame, skewed_trees: DataFrame
) -> DataFrame:
    """Join texts to their `position` in each selected path, partitioned by tree and `lane`.

    `lane` is a salt key. Non-skewed trees use a single value, so their texts and positions are
    co-located in one shuffle. Skewed trees are salted by branch. Their texts are first joined on
    the message key, so each branch receives only the texts it needs.
    """
    skewed_trees = F.broadcast(skewed_trees.withColumn("is_crowded", F.lit(True)))
    salt = F.when(F.col("is_crowded"), F.col("branch")).otherwise(0)
    positions = path_messages.join(skewed_trees, "tree", "left").select(
        *_MESSAGE_KEY,
        salt.alias("lane"),
        F.struct(*_PATH_COLUMNS[1:], "position").alias("place"),
    )
    non_skewed_texts = texts.join(skewed_trees, "tree", "left_anti").withColumn(
        "lane", F.lit(0)
    )
    salted_keys = positions.filter("lane > 0").drop("place")
    skewed_texts = texts.join(skewed_trees, "tree", "left_semi").join(
        salted_keys.hint("merge"), _MESSAGE_KEY
    )
    message_positions = F.collect_list("place").over(
        Window.partitionBy("lane", *_MESSAGE_KEY)
    )
    return (
        non_skewed_texts.unionByName(skewed_texts)
        .unionByName(positions, allowMissingColumns=True)
        .repartition("tree", "lane")
        .withColumn("places", message_positions)
        .filter(F.isnull("place"))
        .select("tree", "lane", "role", "text", F.inline("places"))
    )


def _format_conversations(
    turns: DataFrame, template: ChatTemplate, loss_role: str
) -> DataFrame:
    prefix = F.lit(template.open_turn + template.open_role)
    header = F.concat(
        prefix, template.escape(text_or_empty("role")), F.lit(template.close_role)
    )
    turn_window = Window.partitionBy("lane", *_PATH_COLUMNS).orderBy(
        "position", F.asc_nulls_last("role"), "text"
    )
    turns = turns.withColumn("position", F.row_number().over(turn_window)).select(
        "lane",
        *_PATH_COLUMNS,
        "position",
        (text_or_empty("role") == loss_role).alias("is_learned"),
        header.alias("head"),
        template.escape(F.col("text")).alias("body"),
    )
    suffix_length = len(template.close_turn.encode())
    body_length = F.octet_length("body").cast("bigint")
    cumulative_window = Window.partitionBy("lane", *_PATH_COLUMNS).orderBy("position")
    end = F.sum(F.octet_length("head") + body_length + suffix_length).over(
        cumulative_window
    )
    span = F.struct(
        (end - suffix_length - body_length).alias("start"), body_length.alias("length")
    )
    formatted_turn = F.concat("head", "body", F.lit(template.close_turn)).alias(
        "written"
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", formatted_turn)))
    return (
        turns.withColumn("span", F.when(F.col("is_learned"), span))
        .groupBy("lane", *_PATH_COLUMNS)
        .agg(
            F.array_join(sorted_turns["written"], "").alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
        .select("tree.tree_id", *_PATH_COLUMNS[1:], "formatted", "loss_spans")
    )
