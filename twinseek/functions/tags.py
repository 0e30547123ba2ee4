"""Audience tag and tag-message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed parts of the audience tag; the campaign and the run stamp fill the gaps.
TAG_TEMPLATE = "{{X:MO!Y:LK!Z:01!C:{cid}!V:1!T:{stamp}}}"


def audience_tag(cid: str, stamp: str) -> Column:
    """The campaign's tag, the same literal text for every audience row."""
    return F.lit(TAG_TEMPLATE.format(cid=cid, stamp=stamp))


def tag_message(channel: str | Column, agsid: Column, tag: Column, send_time: str | Column) -> Column:
    """``<channel> TAB TAB <agsid> TAB <tag with ',' as '!'>|~|<send time>``.

    Callers must have removed null IDs and tags: a null would make the message
    null rather than silently shift its fields.
    """
    channel_col = channel if isinstance(channel, Column) else F.lit(channel)
    send_col = send_time if isinstance(send_time, Column) else F.lit(send_time)
    body = F.concat(F.translate(tag, ",", "!"), F.lit("|~|"), send_col)
    return F.concat(channel_col, F.lit("\t\t"), agsid, F.lit("\t"), body)
