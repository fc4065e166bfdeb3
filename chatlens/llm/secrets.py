"""Find secrets in texts, and link the parts of credentials that are spread over several places.

Strong patterns stand alone: assignments to names such as ``password``, access
key ids, long hexadecimal runs.  Weak candidates (a bare 40-character key, a user
name, an endpoint) mean little by themselves.  Every document's identifiers,
secrets and endpoints are joined as intervals: two parts meet when their spans,
widened by ``SCOPE`` code points, overlap.  A weak candidate is reported only when its
complementary parts are in scope and are themselves strong or confirmed.

Everything runs as column expressions inside the scan of the documents: spans
are positions in the text, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.common import read, without

SCOPE = 300
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_MIN = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Weak candidates: a user or client name, a bare mixed-case key, the host of a URL.
LOGIN = r"""(?i)(?<![a-z])(?:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[a-z0-9._@-]{3,}"""
BARE_KEY = (r"(?<![A-Za-z0-9+/])(?=[^0-9\s]{0,39}[0-9])(?=[^A-Z\s]{0,39}[A-Z])(?=[^a-z\s]{0,39}[a-z])"
            r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
ENDPOINT = r"(?i)https?://[a-z0-9.-]+(?::[0-9]+)?"
# In the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "login", "key", "endpoint"]
SPAN = "struct<start:int,kind:int,end:int>"
SPANS = f"array<{SPAN}>"
# Running totals are taken over parts of this many items, then over the parts.
PART = 64
FAR = 1 << 30


def _with(value: Column, use: Callable) -> Column:
    """``use(value)``, with the value computed once however often ``use`` needs it, even inside loops."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(values: Column, combine: Callable, start: int) -> Column:
    """For every item of an array of ints, all items before it combined (an associative operation).

    Folds copy what they gather at every step, so items are gathered in short
    parts, each of which starts from the combined totals of the parts before.
    """
    first = F.lit(start)

    def cut(items: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / PART).cast("int")),
                            lambda i: F.slice(items, i * PART + 1, PART))
        return _with(parts, lambda parts: _with(
            F.transform(parts, lambda part: F.aggregate(part, first, combine)), lambda totals: F.flatten(
                F.transform(parts, lambda part, i: within(part, F.aggregate(F.slice(totals, 1, i), first, combine))))))

    def within(part: Column, state: Column) -> Column:
        begin = F.struct(state.alias("state"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(part, begin, lambda acc, item: F.struct(
            combine(acc["state"], item).alias("state"), F.array_append(acc["out"], acc["state"]).alias("out")),
            lambda acc: acc["out"])

    return _with(values, cut)


def later(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _matches(text: Column, pattern: str, kind: str, value_min: int = 0) -> Column:
    """Spans of all matches, leftmost first, from the lengths of the matches and of what lies between.

    ``value_min``: drop matches whose second group is shorter than this.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if value_min else found
    parts = F.transform(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value")),
                        lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("match"),
                                           F.length(p["value"]).alias("value")))

    def span(part: Column, at: Column) -> Column:
        begin = at + part["gap"]
        placed = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (begin + part["match"]).alias("end"))
        return F.when(part["match"].isNotNull() & (part["value"] >= value_min), placed)

    def spans(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: p["gap"] + F.coalesce(p["match"], F.lit(0)))
        return F.filter(F.zip_with(parts, _running(lengths, lambda a, b: a + b, 0), span), lambda s: s.isNotNull())

    return F.when(text.rlike(pattern), _with(parts, spans)).otherwise(F.array().cast(SPANS))


def _beside(spans: Column, others: Column, gap: int, wanted: bool = True) -> Column:
    """The spans with (or, if not ``wanted``, without) one of ``others`` at most ``gap`` code points away.

    A gap of -1 means overlap.  Both lists are merged in order of their starts;
    then a span only needs to know how far the others before it reach, and
    where the next one starts.
    """
    def listed(own: bool) -> Callable:
        return lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.lit(own).alias("own"))

    def search(merged: Column) -> Column:
        ends = F.transform(merged, lambda s: F.when(s["own"], F.lit(-FAR)).otherwise(s["end"]))
        starts = F.transform(F.reverse(merged), lambda s: F.when(s["own"], F.lit(FAR)).otherwise(s["start"]))
        before, after = _running(ends, later, -FAR), F.reverse(_running(starts, lambda a, b: F.least(a, b), FAR))
        near = F.zip_with(F.zip_with(merged, before, lambda s, reach: F.struct(s.alias("s"), reach.alias("reach"))), after,
                          lambda p, following: F.struct(p["s"].alias("s"), (
                              (p["reach"] + gap >= p["s"]["start"]) | (following <= p["s"]["end"] + gap)).alias("near")))
        found = F.filter(near, lambda p: p["s"]["own"] & (p["near"] == F.lit(wanted)))
        return F.transform(found, lambda p: p["s"].dropFields("own"))

    def compare(both: Column) -> Column:
        merged = F.array_sort(F.concat(F.transform(both["spans"], listed(True)), F.transform(both["others"], listed(False))))
        alone = F.array().cast(SPANS) if wanted else both["spans"]
        return F.when((F.size(both["spans"]) == 0) | (F.size(both["others"]) == 0), alone).otherwise(_with(merged, search))

    return _with(F.struct(spans.alias("spans"), others.alias("others")), compare)


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Add ``strong`` and ``secrets``, arrays of spans (start, kind, end) in code points, end exclusive.

    ``strong`` holds the matches that stand alone; ``secrets`` holds these and the
    linked weak candidates, sorted by start and kind (an index into ``KINDS``).
    Null and empty texts have no spans.  Needs a ``text`` column; columns named
    like the results are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast(SPANS)
    found = without(docs, ["strong", "secrets"]).select(
        "*", _matches(text, ASSIGN, "assign", ASSIGN_MIN).alias("_assign"),
        _matches(text, ACCESS, "access").alias("_access"), _matches(text, HEX, "hex").alias("_hex"),
        _matches(text, LOGIN, "login").alias("_logins"))
    # Keys matter only beside an identifier, so most texts skip their pattern.
    named = F.size("_access") + F.size("_logins") > 0
    found = found.withColumn("strong", F.array_sort(F.concat("_assign", "_access", "_hex"))).withColumn(
        "_keys", F.when(named, _beside(_matches(text, BARE_KEY, "key"), F.col("strong"), -1, wanted=False)).otherwise(none))
    # A login whose own value is a secret or looks like a key identifies nobody.
    found = found.withColumn("_logins", _beside(F.col("_logins"), F.concat("strong", "_keys"), -1, wanted=False))
    found = found.withColumn("_keys", _beside(F.col("_keys"), F.concat("_access", "_logins"), scope))
    found = found.withColumn("_logins", _beside(F.col("_logins"), F.concat("_assign", "_hex", "_keys"), scope))
    # Only confirmed parts make an endpoint worth reporting.
    identifiers, secrets = F.concat("_access", "_logins"), F.concat("_assign", "_hex", "_keys")
    ends = F.when((F.size(identifiers) > 0) & (F.size(secrets) > 0), _beside(
        _beside(_matches(text, ENDPOINT, "endpoint"), identifiers, scope), secrets, scope)).otherwise(none)
    return found.withColumn("secrets", F.array_sort(F.concat("strong", "_keys", "_logins", ends))).drop(
        "_assign", "_access", "_hex", "_logins", "_keys")


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    def cover(spans: Column) -> Column:
        """Each span with the end of those before it."""
        return F.zip_with(spans, _running(F.transform(spans, lambda s: s["end"]), later, 0), lambda s, at: F.struct(
            at.alias("at"), s["start"].alias("start"), s["end"].alias("end")))

    apart = F.filter(_with(spans, cover), lambda s: s["start"] >= s["at"])
    pieces = F.transform(apart, lambda s: F.concat(F.substr(text, s["at"] + 1, s["start"] - s["at"]), F.lit(mark)))
    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), F.substr(text, last + 1, F.length(text)))).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    found = find_secrets(read(spark, base_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(F.col("strong")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
