"""Find known licence texts by the digest of a canonical form.

Case, punctuation, white space, line breaks, copyright lines, names of licensors and
equivalent spellings do not matter. A known text counts wherever it fills a run of
whole lines: where a line begins like a known text, as many characters as that text
has are digested and joined with the digests of known texts. So a notice counts only
if it is complete and nothing else stands in its first and last line.

Defined cases: null and empty texts hold no licence; a text found several times in
a document counts once. Repeated rows are all returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmetrics.llm.license_digests import DIGESTS

#: Characters by which the beginning of a known text is recognised.
START = 16
#: Words that follow "copyright" in sentences of licences, which may be wrapped before it.
_SENTENCE = (r"(?![ \t:-]*(?:(?:notice|holder|owner|law|line|disclaimer|permission|interest|statement|doctrine|license|licence|right)s?"
             r"|ownership|treaty|patent|resulting|and|or|on|of|in|is|to|for|if|are|as|also|like|those)\b)")
#: Lines that name a copyright: with a year, or short ones without.
COPYRIGHT_LINE = (rf"(?m)^[^\p{{L}}\n©]*?(?:copyright\b{_SENTENCE}[^\n]*?[0-9]{{4}}[^\n]*|(?:\(c\)|©)[^\n]{{0,60}}?[0-9]{{4}}[^\n]*|©[^\n]{{0,80}}"
                  rf"|copyright\b{_SENTENCE}[ \t:]*(?:\(c\)|©|[\p{{L}}<\[])[^\n]{{0,80}}|all rights reserved[^\p{{L}}\n]*)$")
#: Names of licensors in otherwise fixed sentences, and what stands for them.
NAMES = {r"\bneither\sthe\snames?\sof\s[\p{L}\p{N}\s]{1,150}?\snor\sthe\snames\sof\s(?:its|any|their)\s(?:\w+\s)?contributors\b":
         "neither the name of the copyright holder nor the names of its contributors",
         r"\bsoftware\sis\sprovided\sby\s[\p{L}\p{N}\s]{1,150}?\sas\sis\sand\sany\b": "software is provided by the copyright holders as is and any",
         r"\bin\sno\sevent\sshall\s[\p{L}\p{N}\s]{1,150}?\sbe\sliable\sfor\sany\sdirect\b":
         "in no event shall the copyright holders be liable for any direct"}
#: Spellings that mean the same in a licence; the first becomes the second.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "merchantibility": "merchantability", "non infringement": "noninfringement",
             "copyright owner": "copyright holder", "favour": "favor", "organisation": "organization", "https": "http"}
_WARRANTY = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
             "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
             "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
             "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_PERMISSION = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
               "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
               "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
               "Software is furnished to do so, subject to the following conditions:")
_KEEP = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.")
_ISC_WARRANTY = ("THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
                 "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
                 "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
                 "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
#: Short notices and short licences: SPDX identifier and wording. Longer ones are known by their digests.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", f"MIT License\n\n{_PERMISSION}\n\n{_KEEP}\n\n{_WARRANTY}"),
    ("MIT", f"{_PERMISSION}\n\n{_KEEP}\n\n{_WARRANTY}"),
    ("MIT", _PERMISSION),
    ("ISC", f"ISC License\n\n{_ISC}\n\n{_ISC_WARRANTY}"),
    ("ISC", f"{_ISC}\n\n{_ISC_WARRANTY}"),
    ("ISC", _ISC),
]


def canonical(text: Column) -> Column:
    """Lower-case words in equivalent spellings, one space or line end between them."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", " ")
    text = F.trim(F.regexp_replace(text, r" ?\n[ \n]*+", "\n"), F.lit(" \n"))
    for other, usual in SPELLINGS.items():
        text = F.regexp_replace(text, other.replace(" ", r"\s"), usual) if " " in other else F.replace(text, F.lit(other), F.lit(usual))
    for named, usual in NAMES.items():
        text = F.regexp_replace(text, named, usual)
    return text


def digest(text: Column) -> Column:
    return F.sha2(F.translate(text, "\n", " "), 256)


def known_digests(spark: SparkSession, known: list[tuple[str, str]] | DataFrame = KNOWN) -> DataFrame:
    """Licence, beginning, length and digest of every known text."""
    texts = known if isinstance(known, DataFrame) else spark.createDataFrame(known, "license string, text string")
    named = texts.toDF("license", "text").select("license", canonical(F.col("text")).alias("t"))
    return named.select("license", F.translate(F.left("t", F.lit(START)), "\n", " ").alias("start"), F.length("t").alias("length"),
                        digest(F.col("t")).alias("digest")).distinct()


def common_licenses(spark: SparkSession) -> DataFrame:
    """The known digests of short notices and of complete common licences and their standard headers."""
    return known_digests(spark).unionAll(spark.createDataFrame(DIGESTS, "license string, start string, length int, digest string"))


def known_runs(text: Column, lines: Column, lengths: dict[str, list[int]]) -> Column:
    """Digests of the runs of whole lines that begin like a known text and are as long, and whether each is the whole text."""
    begins = F.transform(lines, lambda line, i: F.struct((i + 1).alias("at"), F.left(F.when(F.length(line) >= START, line).otherwise(
        F.array_join(F.slice(lines, i + 1, START), " ")), F.lit(START)).alias("start")))
    of_start = F.create_map(*[x for s, n in lengths.items() for x in (F.lit(s), F.array(*map(F.lit, n)))])

    def run(begin: Column, length: Column) -> Column:
        rest = F.array_join(F.slice(lines, begin["at"], length), "\n")
        ends = F.substring(rest, length + 1, F.lit(1)).isin("", "\n")
        return F.struct(F.when(ends, digest(F.left(rest, length))).alias("digest"),
                        ((begin["at"] == 1) & (length == F.length(text))).alias("whole"))

    return F.array_distinct(F.flatten(F.transform(F.filter(begins, lambda b: b["start"].isin(list(lengths))),
                                                  lambda b: F.transform(F.element_at(of_start, b["start"]), lambda n: run(b, n)))))


def scan(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document that holds a known text: its id, the licences in order, and whether its whole text is one.

    The beginnings and lengths of the known texts, a small table, go to every task.
    """
    lengths: dict[str, list[int]] = {}
    for r in known.select("start", "length").distinct().sort("start", "length").collect():
        lengths.setdefault(r["start"], []).append(r["length"])
    normal = docs.select(F.col(id_col).alias("doc"), canonical(F.col(text_col)).alias("t")).withColumn("lines", F.split("t", "\n"))
    texts = normal.select("doc", F.explode(known_runs(F.col("t"), F.col("lines"), lengths)).alias("p")).select("doc", "p.*")
    return (texts.join(known.select("license", "digest"), "digest").groupBy("doc")
            .agg(F.sort_array(F.collect_set("license")).alias("licenses"), F.max("whole").alias("whole_text"))
            .withColumnRenamed("doc", id_col))
