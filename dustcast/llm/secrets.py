"""Secret scans with multipart credential linking.

Strong patterns are reported wherever they occur.  A bare 40-character key or an address proves
nothing alone: such weak candidates are reported only when the parts that complete a credential
lie near them in the same text.  The parts of a text stay together in its row, so the interval
join between them needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.llm.running import running
from dustcast.llm.text import read_table

# Patterns by kind, the group that holds the value, and the value's least length.
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    "endpoint": (r"""https?://[^\x20\x09-\x0D"'<>]+""", 0, 10),
}
KINDS = [*STRONG, *WEAK]
# Characters between the starts of parts that belong together.
REACH = 400


SPAN = "struct<start: int, rank: int, end: int, kind: string>"


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as an array of (start, rank, end, kind), end exclusive.

    Spark has no function for the positions of all matches: they follow from the lengths of the
    matches and of the pieces between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"), F.transform(found, F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("value"))

    def place(at: Column, x: Column) -> tuple[Column, Column]:
        end = at + x["gap"] + F.coalesce(x["match"], F.lit(0))
        span = F.struct((at + x["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return end, F.when(x["value"] >= least, span)

    placed = F.filter(running(lengths, F.lit(0), place, SPAN), lambda span: span.isNotNull())
    return F.when(text.rlike(pattern), placed).otherwise(F.expr(f"CAST(array() AS array<{SPAN}>)"))


def linked(parts: Column, reach: int) -> Column:
    """The weak candidates among ``parts`` (sorted spans) that lie near what completes them.

    One pass forwards and one backwards carry the places of the last access identifier and the last
    secret, so that each part is compared with its nearest ones only.
    """
    def near(last: Column, x: Column) -> tuple[Column, Column]:
        span = x["span"]
        access = F.when(span["kind"] == "access", span["start"]).otherwise(last["access"])
        secret = F.when(span["kind"].isin("assign", "key"), span["start"]).otherwise(last["secret"])
        close = lambda place: F.coalesce(F.abs(span["start"] - place) <= reach, F.lit(False))
        return (F.struct(access.alias("access"), secret.alias("secret")),
                F.struct(span.alias("span"), (x["access"] | close(access)).alias("access"), (x["secret"] | close(secret)).alias("secret")))

    nothing = F.expr("CAST(struct(null, null) AS struct<access: int, secret: int>)")
    seen = F.transform(parts, lambda span: F.struct(span.alias("span"), F.lit(False).alias("access"), F.lit(False).alias("secret")))
    for _ in range(2):
        seen = F.reverse(running(seen, nothing, near, f"struct<span: {SPAN}, access: boolean, secret: boolean>"))
    complete = F.filter(seen, lambda x: x["access"] & ((x["span"]["kind"] == "key") | ((x["span"]["kind"] == "endpoint") & x["secret"])))
    return F.transform(complete, lambda x: x["span"])


def find_secrets(docs: DataFrame, text: Column, reach: int = REACH) -> DataFrame:
    """``docs`` with ``strong`` and ``linked``: arrays of (start, rank, end, kind) in order.

    A bare key is linked when an access identifier starts within ``reach`` characters; an address
    is, when both an access identifier and a secret (assigned or bare) do.  Null text counts as
    empty and has no spans; repeated rows give repeated results.
    """
    text = F.coalesce(text, F.lit(""))
    found = docs.select("*", *[spans(text, kind, *rule).alias(f"found_{kind}") for kind, rule in (STRONG | WEAK).items()])
    weak = F.concat(*[f"found_{kind}" for kind in WEAK])
    possible = (F.size(weak) > 0) & (F.size("found_access") > 0)
    parts = F.sort_array(F.concat(*[f"found_{kind}" for kind in KINDS]))
    return (found.withColumn("strong", F.sort_array(F.concat(*[f"found_{kind}" for kind in STRONG])))
            .withColumn("linked", F.when(possible, linked(parts, reach)).otherwise(F.slice(weak, 1, 0)))
            .drop(*[f"found_{kind}" for kind in KINDS]))


def _listed(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by strong kind and the places of all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, F.col("text"))
    count = lambda kind: F.size(F.filter("strong", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in STRONG],
                        F.sha2(_listed(F.col("strong")), 256).alias("base_sha256"),
                        _listed(F.sort_array(F.concat("strong", "linked"))).alias("spans"))
