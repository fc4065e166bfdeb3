"""Text expressions: quoted names in notices, ASCII stripping, mention removal,
Han runs and word-cloud tokens.

Java regular expressions treat ``\\w`` as ASCII only and ``.`` as skipping
several line separators, so the patterns spell out Unicode classes instead.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# First double-quoted span of a notice, quotes included: '"name" 撤回了一条消息'.
QUOTED_SPAN = r'"[^"]+"'
# Marker of a recall notice.
RECALL_MARKER = "撤回"
# A pat notice: '"a" 拍了拍 "b"'; an invitation: '"a"邀请"b"加入了群聊'.
PAT_NOTICE = r'^"([^"]+)" 拍了拍 "([^"]+)"$'
INVITE_NOTICE = r'^"([^"]+)"邀请"([^"]+)"加入了群聊$'
# ASCII letters and digits, deleted before Chinese keyword segmentation.
ASCII_ALNUM = r"[0-9a-zA-Z]"
# A maximal run of Han characters (Unicode script Han).
HAN_RUN = r"\p{IsHan}+"
# A maximal run of letters and digits of any other script.
OTHER_WORD = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]+"
# A word-cloud token: a letter, digit or underscore, then letters, digits,
# underscores or apostrophes.
CLOUD_TOKEN = r"[\p{L}\p{Nd}_][\p{L}\p{Nd}_']*"
# Characters removed after an @-mention of a listed name, and what they may not contain.
MENTION_TRAILING = 8


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quoted_name(content, keep_quotes: bool = True) -> Column:
    """First double-quoted span; '' when there is none, null when content is null."""
    span = F.regexp_extract(_c(content), QUOTED_SPAN, 0)
    if keep_quotes:
        return span
    return F.when(span == "", span).otherwise(F.substring(span, F.lit(2), F.length(span) - 2))


def is_whole(text) -> Column:
    """Whether a text is a whole number of at most 64 bits: ASCII digits, perhaps after a minus sign."""
    return _c(text).rlike(r"^-?[0-9]+\z") & _c(text).try_cast("bigint").isNotNull()


def strip_ascii_alnum(content) -> Column:
    return F.regexp_replace(_c(content), ASCII_ALNUM, "")


def han_runs(content) -> Column:
    """Array of the maximal Han runs of a text, in order."""
    return F.regexp_extract_all(_c(content), F.lit(HAN_RUN), 0)


def other_words(content) -> Column:
    """Array of the words of a text that are not written in Han characters, in order."""
    return F.regexp_extract_all(_c(content), F.lit(OTHER_WORD), 0)


def strip_mentions_expr(content, names_col, trailing: int = MENTION_TRAILING) -> Column:
    """Delete '@name' plus ``trailing`` characters for each non-null name, in list order.

    ``names_col`` is an ``array<string>`` column (for example the mention list of
    the message's conversation).  Each name is applied to the text left by the
    previous ones.  Null content and a null list leave the text unchanged.
    A name is searched as plain text first; only where it is mentioned does a
    regular expression, built for that name, find what to delete.
    """
    names = F.filter(_c(names_col), lambda n: n.isNotNull())
    suffix = "[^\\n]{" + str(trailing) + "}"

    def step(text, name):
        quoted = F.concat(F.lit("\\Q"), F.replace(name, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
        cut = F.regexp_replace(text, F.concat(F.lit("@"), quoted, F.lit(suffix)), F.lit(""))
        return F.when(F.contains(text, F.concat(F.lit("@"), name)), cut).otherwise(text)

    may_mention = _c(names_col).isNotNull() & _c(content).contains("@")
    return F.when(may_mention, F.aggregate(names, _c(content), step)).otherwise(_c(content))


def cloud_tokens_expr(content) -> Column:
    """Word-cloud tokens of a text: possessive 's stripped, all-digit and empty tokens dropped."""
    raw = F.regexp_extract_all(F.coalesce(_c(content), F.lit("")), F.lit(CLOUD_TOKEN), 0)
    stripped = F.transform(raw, lambda t: F.when(F.lower(t).endswith("'s"),
                                                 F.substring(t, F.lit(1), F.length(t) - 2))
                           .otherwise(t))
    return F.filter(stripped, lambda t: (t != "") & ~t.rlike(r"^\p{Nd}+$"))
