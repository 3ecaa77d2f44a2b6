"""Find licence texts by the digest of their canonical form.

The canonical form is lower case, without lines that only state a copyright, with one
spelling for words that have several, and with single spaces for everything that is no
letter or digit. A passage counts only as a whole: the entire text, or an entire
line of it, as licence notices are. Passages with a digest among those of known texts
are found by a hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that follow "copyright" or "(c)" within the sentences of licences, where a line may begin with either.
WITHIN_TERMS = (
    r"also|and|are|disclaimer|doctrines|holders?|if|including|interest|laws?|licen[cs]es?|like|line|more|notices?|on|or|owners?|ownership"
    r"|patent|permission|resulting|statement|the(?= software|\W*$)|then|those|treaty|under|you"
)
#: A line that only says who holds the copyright, or that all rights are reserved.
COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\p{N}©\n]*(?:©|(?:copyright\b|\(c\))[^\p{L}\p{N}\n]*+(?!(?:" + WITHIN_TERMS + r")\b)[\p{L}\p{N}]"
    r"|all rights reserved(?=[^\p{L}\p{N}\n]*$))[^\n]*$"
)
#: Spellings that mean the same, after lower-casing.
SPELLINGS = {
    r"licence": "license",
    r"sub-\s*license": "sublicense",
    r"non-\s*infringement": "noninfringement",
    r"https?://": "",
    r"\bv(?:ersion|\.)?(\s*)(?=\d)": "version $1",
}


def canonical(text: Column) -> Column:
    """The canonical form, with the line breaks of the text."""
    out = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    for spelling, common in SPELLINGS.items():
        out = F.regexp_replace(out, spelling, common)
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")


def as_line(form: Column) -> Column:
    return F.trim(F.regexp_replace(form, r"\s+", " "))


def find_licenses(df: DataFrame, known: DataFrame, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each key and licence found: ``whole`` tells whether the entire text is a
    licence, ``lines`` how many of its lines are a notice.

    ``known`` has ``license`` and ``text``. Null and empty texts and passages without
    letters or digits match nothing.
    """
    digests = known.select("license", F.sha2(as_line(canonical(F.col("text"))), 256).alias("digest"), as_line(canonical(F.col("text"))).alias("form"))
    digests = digests.filter("form != ''").select("license", "digest").distinct()
    forms = df.select(F.col(key_col), canonical(F.col(text_col)).alias("_form")).filter("_form is not null")
    lines = F.transform(F.split("_form", "\n"), lambda x: F.struct(F.trim(x).alias("passage"), F.lit(False).alias("whole")))
    whole = F.array(F.struct(as_line(F.col("_form")).alias("passage"), F.lit(True).alias("whole")))
    passages = forms.select(key_col, F.inline(F.concat(whole, lines))).filter("passage != ''")
    found = passages.select(key_col, "whole", F.sha2("passage", 256).alias("digest")).join(digests, "digest")
    return found.groupBy(key_col, "license").agg(F.max("whole").alias("whole"), F.sum(F.when(F.col("whole"), 0).otherwise(1)).alias("lines"))
