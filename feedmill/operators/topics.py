"""Topic filters with MQTT wildcards: ``+`` matches one level and a trailing ``#`` matches any number of levels."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.text_forms import is_full_match


def topic_matches(topic: Column, topic_filter: str) -> Column:
    """Return whether a topic matches the filter. The literal prefix is checked separately to allow predicate pushdown."""
    levels = topic_filter.split("/")
    if "#" in levels[:-1] or any(
        len(level) > 1 and re.search("[+#]", level) for level in levels
    ):
        raise ValueError(
            f"in {topic_filter!r}, a wildcard must be a whole level and '#' the last one"
        )
    if "+" not in levels and "#" not in levels:
        return topic == topic_filter
    if levels == ["#"]:
        return topic.isNotNull()
    pattern = "/".join(
        "[^/]*" if level == "+" else re.escape(level)
        for level in levels
        if level != "#"
    )
    prefix = re.split("/?[+#]", topic_filter)[0]
    return topic.startswith(prefix) & is_full_match(
        topic, pattern + ("(?s:/.*)?" if levels[-1] == "#" else "")
    )


def fan_out(messages: DataFrame, topic_filters: Sequence[str]) -> DataFrame:
    """Return one row per message and matching ``topic_filter``, in a single pass."""
    matches = [
        F.when(topic_matches(F.col("topic"), pattern), pattern)
        for pattern in dict.fromkeys(topic_filters)
    ]
    return messages.select(
        F.explode(F.array_compact(F.array(*matches))).alias("topic_filter"), "*"
    )
