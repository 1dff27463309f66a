"""Secret scans with a trigram index: only texts that can match a rule are searched by it.

From each rule's regex follow the trigrams that any match must hold, as a Boolean query.
The index lists, for each of these trigrams, the texts that hold it.  Intersecting the
lists as the queries say leaves the candidates of each rule, and only these are searched
with the regex itself.  A rule without such trigrams is tried on every text.

All of it is DataFrame expressions.  A null text has no secrets.  Rows that share an id, or
have none, are searched when any of them is a candidate, so no secret is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightspark.llm.fragments import free_name


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts if ``group`` has at least ``size`` characters."""

    kind: str
    regex: str
    group: int = 0
    size: int = 1
    base: bool = False


#: Where spans start together, the kind listed first comes first.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        size=6,
        base=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Rule("hex", r"[0-9a-f]{24,}", base=True),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abps]-[A-Za-z0-9-]{20,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)

#: Most strings that a part of a regex may stand for before it is taken as open.
MOST_STRINGS = 24
MASK = "[SECRET]"


def _strings(node: tuple) -> set[str] | None:
    """Every lower-cased string that a part of a regex matches, or None if they are many."""
    kind, value = node
    if kind is kinds.LITERAL:
        return {chr(value).lower()}
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is kinds.SUBPATTERN:
        return _joined(value[-1])
    if kind is kinds.BRANCH:
        parts = [_joined(part) for part in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is kinds.MAX_REPEAT and value[1] == 1:
        once = _joined(value[2])
        return None if once is None else once | ({""} if value[0] == 0 else set())
    return None


def _joined(nodes: list[tuple]) -> set[str] | None:
    found = {""}
    for node in nodes:
        own = _strings(node)
        if own is None or len(own) * len(found) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, own)}
    return found


def trigram_query(regex: str) -> list[list[frozenset[str]]]:
    """Conditions that all hold for a text with a match: of each, one set of trigrams is there in full."""
    runs: list[set[str]] = [{""}]
    for node in parser.parse(regex):
        own = _strings(node)
        if own is None:
            runs.append({""})
        elif len(own) * len(runs[-1]) > MOST_STRINGS:
            runs.append(own)
        else:
            runs[-1] = {a + b for a, b in product(runs[-1], own)}
    clauses = []
    for run in runs:
        if min(map(len, run)) >= 3:
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
            clauses.append([s for s in sets if not any(other < s for other in sets)])
    return clauses


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ids of texts that meet the trigram query of a rule, with these rules' kinds."""
    queries = {rule.kind: trigram_query(rule.regex) for rule in rules}
    parts = [
        (trigram, kind, clause, choice, len(trigrams), len(clauses))
        for kind, clauses in queries.items()
        for clause, choices in enumerate(clauses)
        for choice, trigrams in enumerate(choices)
        for trigram in sorted(trigrams)
    ]
    wanted = docs.sparkSession.createDataFrame(parts, "trigram string, kind string, clause int, choice int, trigrams int, clauses int")
    terms = F.array(*[F.lit(t) for t in sorted({part[0] for part in parts})])
    # The lower-cased text is bound to a variable, so that it is made once and not for each trigram.
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(terms, lambda term: F.contains(text, term)))[0]
    postings = docs.select("doc_id", F.explode(held).alias("trigram"))
    return (
        postings.join(F.broadcast(wanted), "trigram")
        .groupBy("doc_id", "kind", "clause", "clauses", "choice", "trigrams")
        .agg(F.count("*").alias("found"))
        .where("found >= trigrams")
        .groupBy("doc_id", "kind", "clauses")
        .agg(F.count_distinct("clause").alias("met"))
        .where("met = clauses")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(rule: Rule, order: int) -> Column:
    """Spans of a rule in a text, in code points: what splits it and what lies between adds up to places."""
    text, regex = F.col("text"), F.lit(rule.regex)
    matches = F.arrays_zip(
        F.split(text, rule.regex, -1).alias("before"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, regex, F.lit(rule.group)).alias("value"),
    )
    empty = F.lit([]).cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["before"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        counts = F.char_length(part["value"]) >= rule.size
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(matches, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "secret_spans") -> DataFrame:
    """The rows with all their columns and start, end and kind of each secret, by start.

    These stand in ``column``, which replaces one of that name.
    """
    candidate, met = free_name(docs, "_candidate"), free_name(docs, "_kinds")
    scanned = [rule for rule in rules if not trigram_query(rule.regex)]
    found = candidates(docs, rules).select(F.col("doc_id").alias(candidate), F.col("kinds").alias(met))
    empty = F.lit([]).cast("array<struct<start:int,order:int,end:int,kind:string>>")
    spans = [
        F.when(F.col("text").rlike(rule.regex) if rule in scanned else F.array_contains(met, rule.kind), _spans(rule, order)).otherwise(empty)
        for order, rule in enumerate(rules)
    ]
    return (
        docs.join(found, F.col("doc_id").eqNullSafe(F.col(candidate)), "left")
        .withColumn(column, F.array_sort(F.concat(*[F.coalesce(s, empty) for s in spans])))
        .drop(candidate, met)
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per text: the secrets of each base kind, a digest of the base spans, and all spans as text."""
    base = [rule.kind for rule in rules if rule.base]
    spans = F.col("secret_spans")
    found = find_secrets(docs.select("doc_id", "text"), rules)
    listed = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(listed) - F.size(F.array_remove(listed, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *counts,
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows with each secret in their text replaced by a mask; overlapping secrets share one."""
    text = F.col("text")

    def add(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        kept = F.concat(state["out"], text.substr(state["at"] + 1, span["start"] - state["at"]), F.lit(MASK))
        return F.struct(F.when(apart, kept).otherwise(state["out"]).alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    spans = free_name(docs, "secret_spans")
    masked = F.aggregate(
        spans,
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        add,
        lambda state: F.concat(state["out"], text.substr(state["at"] + 1, F.char_length(text))),
    )
    return find_secrets(docs, rules, spans).withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(text)).drop(spans)
