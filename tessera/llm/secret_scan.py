"""Find secrets in texts with an inverted index of trigrams in front of the rules.

Each rule's regular expression gives a Boolean query: one of several sets of trigrams that every match
must contain. Posting lists say which texts hold which of these trigrams; intersecting them names the
candidates of a rule, and only those are searched with its expression. A rule without a mandatory
trigram, such as a run of hexadecimal digits, is searched for everywhere.

Everything runs as DataFrame expressions. Texts are indexed by content, so copies share their postings.
"""

from __future__ import annotations

import re._parser as regex_parser
from collections.abc import Callable
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import stored, unused_name


class Rule(NamedTuple):
    """``kind`` of secret, its expression, and how long a match's ``group`` must be at least."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Credentials in assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Further well-known formats.
MORE_RULES = (
    # with its body, if that ends before the next five dashes; so a text of many headers is read only once
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=:,\s\\]*+(?:-{1,4}+[A-Za-z0-9+/=:,\s\\]++)*+-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("hosting_token", r"gh[opsu]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES
UNKNOWN = "\0"
MOST_VARIANTS = 256


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match contains whole; empty if there is none."""
    variants = _variants(regex_parser.parse(pattern))
    sets = {frozenset(v[i : i + 3] for i in range(len(v) - 2) if UNKNOWN not in v[i : i + 3]) for v in variants}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def _variants(parts) -> set[str]:
    """The texts that match, with UNKNOWN for whatever isn't one of a few literals."""
    options = []
    for kind, value in parts:
        name, option = str(kind), {UNKNOWN}
        if name == "LITERAL":
            option = {chr(value).lower()}
        elif name == "IN" and len(value) <= 4 and all(str(k) == "LITERAL" for k, _ in value):
            option = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            option = _variants(value[-1])
        elif name == "BRANCH":
            option = set().union(*map(_variants, value[1]))
        elif name == "MAX_REPEAT" and value[1] == 1:
            option = {"", *_variants(value[2])}
        elif name == "MAX_REPEAT" and value[0] > 0:
            option = {v + UNKNOWN for v in _variants(value[2])}
        options.append(option)
        if len(option) > MOST_VARIANTS:
            return {UNKNOWN}
    total = 1
    for option in options:
        total *= len(option)
    return {"".join(v) for v in product(*options)} if total <= MOST_VARIANTS else {UNKNOWN}


def candidate_rules(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``content`` and ``kinds``: the rules whose trigram query the text with this hash satisfies.

    ``texts`` has ``content`` (a 64-bit hash) and ``text``. Texts that no rule selects have no row.
    """
    wanted = [(rule.kind, i, gram, len(grams)) for rule in rules for i, grams in enumerate(trigram_query(rule.pattern)) for gram in sorted(grams)]
    lowered = texts.select("content", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(gram)), F.lit(gram)) for gram in sorted({w[2] for w in wanted}))))
    postings = lowered.select("content", F.explode(held).alias("trigram")).distinct()
    queries = F.map_from_entries(
        F.array(
            *(
                F.struct(F.lit(gram), F.array(*(F.struct(F.lit(k).alias("kind"), F.lit(i).alias("variant"), F.lit(n).alias("needed")) for k, i, g, n in wanted if g == gram)))
                for gram in sorted({w[2] for w in wanted})
            )
        )
    )
    asked = postings.select("content", F.inline(F.element_at(queries, F.col("trigram"))))
    whole = asked.groupBy("content", "kind", "variant", "needed").count().where(F.col("count") == F.col("needed"))
    return whole.groupBy("content").agg(F.sort_array(F.collect_set("kind")).alias("kinds"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a last column ``secrets``: spans (``start``, ``place``, ``end``, ``kind``) in ``text``.

    Positions are code points, ``end`` exclusive; ``place`` is the rule's place in ``rules``. For each
    rule matches are taken from the left without overlaps, and those that are too short are dropped.
    Null texts have none. Repeated rows each keep their own result.
    """
    content, kinds, secrets = (unused_name(docs, name) for name in ("_content", "_kinds", "secrets"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    candidates = stored(candidate_rules(docs.select(F.xxhash64(text).alias("content"), text.alias("text")), rules), "secret-candidates")
    keyed = docs.withColumn(content, F.xxhash64(text)).join(candidates.select(F.col("content").alias(content), F.col("kinds").alias(kinds)), content, "left")

    hits = {rule: unused_name(docs, f"_hits_{rule.kind}") for rule in rules}
    found = {}
    for rule, name in hits.items():
        matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
        found[name] = F.when(F.array_contains(kinds, rule.kind), matches) if trigram_query(rule.pattern) else matches
    searched = keyed.select("*", *(hit.alias(name) for name, hit in found.items()))
    spans = [F.when(F.size(name) > 0, _spans(text, F.col(name), rule, place)) for place, (rule, name) in enumerate(hits.items())]
    every = F.array_sort(F.flatten(F.array_compact(F.array(*spans))))
    return searched.select(*(f"`{c}`" for c in docs.columns), every.alias(secrets))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed only once."""
    return F.transform(F.array(value), use)[0]


def _in_runs(items: Column) -> Column:
    """Items of a non-empty array in runs as long as there are runs.

    Each step of an aggregate copies what it has built so far. Building runs first keeps that cheap in
    texts with very many matches.
    """

    def cut(all_items: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(all_items))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.size(all_items) - 1, length), lambda at: F.slice(all_items, at + 1, length))

    return _once(items, cut)


def _spans(text: Column, matches: Column, rule: Rule, place: int) -> Column:
    """Spans of ``matches``: what lies between them gives their positions."""
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.zip_with(F.arrays_zip(gaps.alias("gap"), F.transform(matches, F.length).alias("size")), values, lambda s, v: F.struct(s["gap"].alias("gap"), s["size"].alias("size"), (F.length(v) >= rule.least).alias("whole")))

    def step(state: Column, s: Column) -> Column:
        start = state["at"] + s["gap"]
        end = start + F.coalesce(s["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(s["whole"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def run(state: Column, some: Column) -> Column:
        own = F.aggregate(some, F.struct(state["at"].alias("at"), none.alias("spans")), step)
        return _once(own, lambda own: F.struct(own["at"].alias("at"), F.array_append(state["spans"], own["spans"]).alias("spans")))

    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,place:int,end:int,kind:string>>>").alias("spans"))
    return F.aggregate(_in_runs(steps), begin, run, lambda state: F.flatten(state["spans"]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _amount(place: int) -> Column:
    return F.size(F.filter("secrets", lambda s: s["place"] == place)).cast("long")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest of their spans, and all spans."""
    found = find_secrets(docs.select("doc_id", "text"))
    counts = (_amount(place).alias(f"n_{rule.kind}") for place, rule in enumerate(BASE_RULES))
    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; overlapping ones by one mask."""
    found = find_secrets(docs)
    spans = F.col(f"`{found.columns[-1]}`")
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def masked_part(part: Column, offset: Column, some: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            start, end = s["start"] - offset, s["end"] - offset
            kept = F.when(start >= state["at"], F.concat(F.substring(part, state["at"] + 1, start - state["at"]), F.lit(mask))).otherwise("")
            return F.struct(F.greatest(state["at"], end).alias("at"), F.concat(state["done"], kept).alias("done"))

        return F.aggregate(some, begin, step, lambda state: state["done"])

    def run(state: Column, some: Column) -> Column:
        end = F.greatest(state["at"], F.array_max(F.transform(some, lambda s: s["end"])))
        part = F.substring("text", state["at"] + 1, end - state["at"])
        done = _once(part, lambda part: masked_part(part, state["at"], some))
        return F.struct(end.alias("at"), F.concat(state["done"], done).alias("done"))

    masked = F.aggregate(_in_runs(spans), begin, run, lambda state: F.concat(state["done"], F.substring("text", state["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))).select(*(f"`{c}`" for c in docs.columns))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every text of the table ``documents``; see ``secret_digests``."""
    return secret_digests(spark.read.parquet(f"{base}/documents.parquet"))
