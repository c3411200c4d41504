"""Find personal data in whole texts: exact patterns, and further spans by weak supervision.

E-mail and IP addresses, card numbers and phone numbers come from patterns with
checks of their digits. Other long numbers and opaque strings are candidates.
Simple labelers vote for or against each candidate: its form, lists of issuer and
key prefixes, a checksum or its variety of characters, trigger words before it,
and the sign before it. Expectation-maximisation estimates how reliable each
labeler is from how they agree over the whole corpus, for numbers and strings apart,
and the probabilities that follow train a classifier of spans, which decides about
the candidates.

Only DataFrame functions run on the executors. The driver sees counts per
combination of votes and per feature value, whose number is fixed.

Defined cases: a null text counts as empty and has no spans. Positions count
code points, the end is exclusive. A further span never overlaps a pattern's
span. Repeated rows get equal results.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmetrics.llm.tables import stored

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
#: Patterns in the order of kinds. Matches start where a run of their characters starts, so long runs are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Text that a pattern needs; texts without it are not searched.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
CANDIDATES = {
    "number": r"(?<![A-Za-z0-9])[0-9](?:[\x20.()-]{0,2}+[0-9]){8,}+(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{20,}+",
}
KINDS = [*PATTERNS, *CANDIDATES]
ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
KEY_PREFIXES = "^(?:AKIA|ASIA|ghp_|gho_|glpat-|sk_|pk_|sk-|xox[abp]-|AIza|eyJ)"
TRIGGERS = r"(?i)\b(?:token|secret|password|passwd|pwd|api.?key|key|card|visa|account|iban|phone|tel|mobile|call|fax|ssn)\b"
CONTEXT = 24
_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"
#: Matches of a text that are located together.
CHUNK = 256


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid(kind: str, value: Column) -> Column:
    """Whether a pattern's match passes the checks of its kind."""
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits(value)).between(14, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def chunked(items: Column) -> Column:
    """The array in pieces of at most CHUNK items."""
    cut = lambda all: F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(all) - 1, F.lit(0)) / CHUNK).cast("int")),
                                  lambda k: F.slice(all, k * CHUNK + 1, F.lit(CHUNK)))
    return F.transform(F.array(items), cut)[0]  # makes ``items`` once, not for every piece


def clear_of(candidates: Column, spans: Column) -> Column:
    """The candidates that overlap none of the spans, which are in order of their starts."""
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    pieces = F.transform(chunked(spans), lambda c: F.struct(
        F.array_min(F.transform(c, lambda s: s["start"])).alias("start"), F.array_max(F.transform(c, lambda s: s["end"])).alias("end"), c.alias("spans")))
    # The outer transform keeps the pieces, which would else be made anew for every candidate.
    clear = lambda found: F.filter(candidates, lambda c: ~F.exists(found, lambda p: meets(p, c) & F.exists(p["spans"], lambda s: meets(s, c))))
    return F.when((F.size(spans) > 0) & (F.size(candidates) > 0), F.transform(F.array(pieces), clear)[0]).otherwise(candidates)


def scanned(items: Column, carried: Callable[[Column], Column], join: Callable[[Column, Column], Column],
            step: Callable[[Column, Column], Column], begin: Callable[[Column, Column], Column]) -> Column:
    """Arrays that a state carries along ``items``, one after the other.

    Appending to one long array would copy it for every item. Items are therefore taken
    in groups of CHUNK. ``carried`` gives what a group adds to the state, ``join`` adds it
    to the state before, ``begin`` starts a group between the states before and after it, and
    ``step`` reads an item; a group's state has its result in ``out``.
    """
    chunks = chunked(items)
    before = F.aggregate(chunks, F.array(F.lit(0)), lambda acc, c: F.concat(acc, F.array(join(F.element_at(acc, -1), carried(c)))))
    bounds = F.zip_with(F.slice(before, F.lit(1), F.size(chunks)), F.slice(before, F.lit(2), F.size(chunks)),
                        lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.flatten(F.zip_with(chunks, bounds, lambda c, at: F.aggregate(c, begin(at["a"], at["b"]), step, lambda acc: acc["out"])))


def located(text: Column, values: Column, pattern: str) -> Column:
    """Start, end, value and the text before it of all matches of a pattern, given the matches' values.

    The text between matches gives their distances; starts are running sums.
    """
    pairs = F.zip_with(values, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), lambda v, gap: F.struct(
        F.length(gap).alias("gap"), F.length(v).alias("n"), v.alias("v"), F.substring(gap, -CONTEXT, CONTEXT).alias("before")))

    def add(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        end = start + x["n"]
        span = F.struct(start.alias("start"), end.alias("end"), x["v"].alias("value"), x["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    return F.when(F.size(values) > 0, scanned(
        pairs, lambda c: F.aggregate(c, F.lit(0), lambda n, x: n + x["gap"] + x["n"]), lambda a, b: a + b, add,
        lambda at, _: F.struct(at.alias("at"), F.expr(f"cast(array() as {_SPANS})").alias("out")))).otherwise(F.expr(f"cast(array() as {_SPANS})"))


def described(text: Column, values: Column, kind: str, pattern: str) -> Column:
    """The valid spans of one kind, each with its kind and the text between it and the match before."""
    return F.transform(
        F.filter(located(text, values, pattern), lambda s: valid(kind, s["value"])),
        lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"), s["end"].alias("end"),
                           F.lit(kind).alias("kind"), s["value"].alias("value"), s["before"].alias("before")))


def find_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans``: an array of (start, kind_order, end, kind, value, before) of pattern spans and candidates."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = {k: f"__{k}" for k in KINDS}
    none = F.expr("cast(array() as array<string>)")
    found = docs.withColumns({names[k]: F.when(text.contains(NEEDS.get(k, "")), F.regexp_extract_all(text, F.lit(p), F.lit(0)))
                              .otherwise(none) for k, p in (PATTERNS | CANDIDATES).items()})
    checked = {names[k]: described(text, F.col(names[k]), k, p) for k, p in (PATTERNS | CANDIDATES).items()}
    found = found.withColumns(checked)
    sure = F.concat(*[F.col(names[k]) for k in PATTERNS])
    more = clear_of(F.concat(*[F.col(names[k]) for k in CANDIDATES]), F.sort_array("__sure"))
    return (found.withColumn("__sure", sure).withColumn("spans", F.sort_array(F.concat("__sure", more)))
            .drop("__sure", *names.values()))


def votes(span: Column) -> dict[str, Column]:
    """Votes of the labelers about a candidate: 1 for personal, -1 against, 0 where a labeler has nothing to say.

    Commit hashes and checksums look like secrets, so the words and the sign before a
    candidate also vote against it where they say nothing of the kind.
    """
    value, secret, count = span["value"], span["kind"] == "secret", F.length(digits(span["value"]))
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    variety = F.size(F.array_distinct(F.split(value, "")))
    return {
        "form": F.when(secret, vote(F.lit(False), ~value.rlike("[A-Za-z].*[0-9].*[A-Za-z]"))).otherwise(vote(count.between(13, 19), count > 19)),
        "list": F.when(secret, vote(value.rlike(KEY_PREFIXES), F.lit(False))).otherwise(
            vote(digits(value).rlike(ISSUERS) & count.isin(15, 16), ~count.isin(15, 16))),
        "check": F.when(secret, vote(variety >= 10, variety < 6)).otherwise(vote(F.call_function("luhn_check", digits(value)), F.lit(False))),
        "trigger": vote(span["before"].rlike(TRIGGERS), F.lit(True)),
        "sign": vote(span["before"].rlike(r"[=:]\s*[\"']?$"), F.lit(True)),
    }


def features(span: Column) -> Column:
    """The values that the span classifier looks at; each has few possible values per kind."""
    value = span["value"]
    tenth = F.floor(10 * F.length(digits(value)) / F.length(value))
    named = {"length": F.least(F.length(value), F.lit(50)), "digits": tenth,
             "trigger": span["before"].rlike(TRIGGERS), "last": F.regexp_extract(span["before"], r"([=:\"'#/.,(-]|\s|$)$", 1)}
    return F.array(*[F.concat_ws("|", span["kind"], F.lit(n), v.cast("string")) for n, v in named.items()])


def estimate(patterns: list[tuple[tuple[int, ...], int]], turns: int = 50) -> dict[tuple[int, ...], float]:
    """The probability of being personal for each combination of votes, by expectation-maximisation.

    Votes are taken as independent given the truth. Each labeler has its own rates of
    the three votes for personal and for other spans; counts start from one, and the first
    guess is the majority.
    """
    truth = {v: 1 / (1 + math.exp(-sum(v))) for v, _ in patterns}
    for _ in range(turns):
        total = sum(n for _, n in patterns)
        prior = (1 + sum(n * truth[v] for v, n in patterns)) / (2 + total)
        rates = []
        for k in range(len(next(iter(truth), ()))):
            yes, no = {-1: 1.0, 0: 1.0, 1: 2.0}, {-1: 2.0, 0: 1.0, 1: 1.0}
            for v, n in patterns:
                yes[v[k]] += n * truth[v]
                no[v[k]] += n * (1 - truth[v])
            rates.append({x: math.log(yes[x] / sum(yes.values())) - math.log(no[x] / sum(no.values())) for x in yes})
        for v in truth:
            odds = math.log(prior / (1 - prior)) + sum(r[x] for r, x in zip(rates, v))
            truth[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth


def lookup(key: Column, values: dict[str, float], default: float) -> Column:
    """A constant table as an expression."""
    if not values:
        return F.lit(default)
    return F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for item in values.items() for x in item]), key), F.lit(default))


def train(found: DataFrame) -> dict[str, float]:
    """The span classifier, from all candidates of a table made by ``find_spans``.

    Each kind of candidate is learned apart: the log-odds of the kind, and a weight for each
    value of a feature within it.
    """
    candidates = found.select(F.explode("spans").alias("s")).filter(F.col("s.kind_order") >= len(PATTERNS))
    combined = F.concat_ws(",", *[v.cast("string") for v in votes(F.col("s")).values()])
    counts = candidates.groupBy("s.kind", combined.alias("votes")).count().collect()
    truth = {}
    for kind in CANDIDATES:
        known = estimate([(tuple(map(int, r["votes"].split(","))), r["count"]) for r in counts if r["kind"] == kind])
        truth |= {f"{kind}|{','.join(map(str, v))}": p for v, p in known.items()}
    p = lookup(F.concat_ws("|", "s.kind", combined), truth, 0.5)
    sums = (candidates.select(p.alias("p"), F.explode(features(F.col("s"))).alias("feature"))
            .groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect())
    weights = {}
    for kind in {r["feature"].split("|")[0] for r in sums}:
        own = [r for r in sums if r["feature"].startswith(f"{kind}|")]
        yes, no = (sum(r[c] for r in own if r["feature"].startswith(f"{kind}|trigger|")) for c in ("yes", "no"))
        weights[kind] = math.log((yes + 1) / (no + 1))
        weights |= {r["feature"]: math.log((r["yes"] + 0.5) / (yes + 1)) - math.log((r["no"] + 0.5) / (no + 1)) for r in own}
    return weights


def decide(found: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Keep the spans of patterns, and the candidates that the classifier takes for personal."""
    score = lambda s: F.aggregate(features(s), lookup(s["kind"], weights, 0.0), lambda acc, f: acc + lookup(f, weights, 0.0))
    return found.withColumn("spans", F.filter("spans", lambda s: (s["kind_order"] < len(PATTERNS)) | (score(s) > 0)))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one.

    ``spans`` are in order of their starts.
    """
    def add(acc: Column, s: Column) -> Column:
        fresh = F.array(F.substring(acc["own"], acc["at"] - acc["from"] + 1, s["start"] - acc["at"]), F.concat(F.lit("<"), s["kind"], F.lit(">")))
        return F.struct(acc["own"].alias("own"), acc["from"].alias("from"), F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], F.concat(acc["out"], fresh)).otherwise(acc["out"]).alias("out"))

    # Each group of spans cuts its own part of the text, so that a long text is not searched for every span.
    begin = lambda at, last: F.struct(F.substring(text, at + 1, F.greatest(last - at, F.lit(0))).alias("own"), at.alias("from"), at.alias("at"),
                                      F.expr("cast(array() as array<string>)").alias("out"))
    parts = scanned(spans, lambda c: F.array_max(F.transform(c, lambda s: s["end"])), F.greatest, add, begin)
    end = F.array_max(F.transform(spans, lambda s: s["end"]))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(parts, ""), F.substring(text, end + 1, F.length(text)))).otherwise(text)


def without_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its kind."""
    found = stored(find_spans(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("body")), "body")
                   .select("row", "spans"), "texts-with-spans")
    text = masked(F.col("row")[text_col], F.col("spans"))
    return decide(found, train(found)).select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
