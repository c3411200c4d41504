"""Quality by hierarchical empirical Bayes: a document's own evidence, its site and its section.

Measures of a text fall into bands; labelled documents show how often each band
occurs in good and in bad texts, which gives a document's log-odds. Every
document then counts towards its site and its section with its label, or with its
own probability where it has none. A section's rate of good documents is drawn
towards its site's, and a site's towards the global one; how strongly follows from
how much rates vary between sites and between sections. The final log-odds join
the document's evidence with its section's rate.

Defined cases: null texts count as empty; a null site or section is one of its
own; without labels every probability is a half. Repeated rows are scored alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that running text hardly uses.
ODD_CHARACTERS = "#*$%&|<>{}[]\\~^="
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BANDS = 12


def text_bands(text: Column) -> Column:
    """Bands of length, odd characters, capitals, exclamation marks, and distinct words and lines."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda chars: (F.length(text) - F.length(F.translate(text, chars, ""))) / size
    fall = lambda x: F.least(F.floor(-F.log2(F.greatest(x, F.lit(2.0 ** -BANDS)))), F.lit(BANDS))
    distinct = lambda parts: F.floor(10 * F.size(F.array_distinct(parts)) / F.size(parts))
    bands = {"length": F.floor(F.log2(size)), "odd": fall(share(ODD_CHARACTERS)), "capitals": fall(share(CAPITALS)),
             "exclaimed": fall(share("!")), "words": distinct(F.split(text, " ")), "lines": distinct(F.split(text, "\n"))}
    return F.array(*[F.concat(F.lit(f"{n}:"), b.cast("string")) for n, b in bands.items()])


def learn_evidence(banded: DataFrame, bands: str, label: str) -> dict[str, float]:
    """Log-odds for a good text of every band, from all labelled documents; bands are few."""
    y = F.col(label)
    rows = (banded.filter(y.isNotNull()).select(F.explode(bands).alias("band"), y.alias("y")).groupBy("band")
            .agg(F.sum("y").alias("good"), F.sum(1 - F.col("y")).alias("bad")).collect())
    good, bad = (sum(r[c] for r in rows if r["band"].startswith("length:")) for c in ("good", "bad"))
    return {r["band"]: math.log((r["good"] + 0.5) / (good + 1)) - math.log((r["bad"] + 0.5) / (bad + 1)) for r in rows}


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def shrunk(groups: DataFrame, parent: Column) -> DataFrame:
    """Add ``rate``: each group's rate of good documents, drawn towards its parent's.

    The strength, in documents, is the ratio of the variance within groups to that
    between them, by the method of moments over all groups.
    """
    p, n = F.col("good") / F.col("n"), F.col("n")
    within = F.sum(n * parent * (1 - parent)) / F.sum(n)
    between = F.greatest(F.sum(n * (p - parent) ** 2 - parent * (1 - parent)) / F.sum(n), within / 10_000)
    strength = groups.agg(F.coalesce(within / between, F.lit(1.0)).alias("strength")).first()["strength"] or 1.0
    return groups.withColumn("rate", (F.col("good") + strength * parent) / (n + strength))


def site_posteriors(banded: DataFrame, bands: str, label: str, site: str, section: str) -> DataFrame:
    """Add ``text_odds``, ``site_rate``, ``section_rate`` and ``probability`` of a good text.

    ``banded`` is read several times and should be a stored table.
    """
    weights = learn_evidence(banded, bands, label)
    table = F.create_map(*[F.lit(x) for item in (weights or {"": 0.0}).items() for x in item])
    odds = F.aggregate(bands, F.lit(0.0), lambda acc, b: acc + F.coalesce(F.try_element_at(table, b), F.lit(0.0)))
    known = banded.agg(F.avg(label)).first()[0]
    prior = 0.5 if known is None else min(max(known, 1e-3), 1 - 1e-3)
    start = math.log(prior / (1 - prior))
    scored = (banded.withColumn("text_odds", odds)
              .withColumns({"of_site": F.coalesce(site, F.lit("")), "of_section": F.coalesce(section, F.lit(""))}))
    good = F.coalesce(F.col(label).cast("double"), 1 / (1 + F.exp(-(F.col("text_odds") + start))))
    sections = scored.groupBy("of_site", "of_section").agg(F.sum(good).alias("good"), F.count(F.lit(1)).alias("n"))
    sites = shrunk(sections.groupBy("of_site").agg(F.sum("good").alias("good"), F.sum("n").alias("n")), F.lit(prior))
    sections = shrunk(sections.join(sites.select("of_site", F.col("rate").alias("site_rate")), "of_site"), F.col("site_rate"))
    joined = scored.join(sections.select("of_site", "of_section", "site_rate", F.col("rate").alias("section_rate")),
                         ["of_site", "of_section"])
    return joined.withColumn("probability", 1 / (1 + F.exp(-(F.col("text_odds") + log_odds(F.col("section_rate")))))).drop(
        "of_site", "of_section")
