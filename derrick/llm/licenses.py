"""Finding licence statements in texts with ordered signature rules.

Every licence has a rule for its machine-readable tag, for a grant ("released
under ...") and for its bare name, each with and without a version.  A rule runs
only on texts that hold one of its keywords.  Of detections that overlap, one that lies
within another gives way: "CC BY" in "licensed under CC BY-NC 4.0" isn't a
licence of its own.  All of it is Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence families: label, keywords of which every match of the name holds one, name as a regular expression, versions.
FAMILIES = [
    ("afl", "academic", "academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e", "1.0 3.0"),
    ("apache", "apache", r"apache(?: software)?(?: licen[cs]e|(?=,? (?:version |ver\.? |v\.? ?)?\d))", "1.0 1.1 2.0"),
    ("apsl", "apple", "apple public source licen[cs]e", "1.0 1.1 1.2 2.0"),
    ("artistic", "artistic", "artistic licen[cs]e", "1.0 2.0"),
    ("beerware", "beer", "beer-?ware(?: licen[cs]e)?", ""),
    ("bsd-0-clause", "bsd", "(?:bsd zero clause|0-clause bsd|0bsd)(?: licen[cs]e)?", ""),
    ("bsd-2-clause", "bsd 2-clause", "(?:simplified bsd|(?:bsd )?2-clause(?: bsd)?)(?: licen[cs]e)?", ""),
    ("bsd-3-clause", "bsd 3-clause", "(?:new bsd|modified bsd|(?:bsd )?3-clause(?: bsd)?)(?: licen[cs]e)?", ""),
    ("bsd", "bsd", "bsd licen[cs]e", ""),
    ("bsl", "boost", "boost software licen[cs]e", "1.0"),
    ("busl", "business", "business source licen[cs]e", "1.0 1.1"),
    ("cc-by", "cc commons", "(?:cc[ -]by|creative commons attribution)", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "cc", "cc[ -]by[ -]nc", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "cc", "cc[ -]by[ -]nc[ -]nd", "2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "cc", "cc[ -]by[ -]nc[ -]sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "cc", "cc[ -]by[ -]nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "cc", "cc[ -]by[ -]sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc0", "cc0", "cc0", "1.0"),
    ("cddl", "distribution", "common development and distribution licen[cs]e", "1.0 1.1"),
    ("cecill", "cecill", "cecill", "1.0 2.0 2.1"),
    ("cpal", "attribution", "common public attribution licen[cs]e", "1.0"),
    ("cpl", "common", "common public licen[cs]e", "1.0"),
    ("ecl", "educational", "educational community licen[cs]e", "1.0 2.0"),
    ("epl", "eclipse", "eclipse public licen[cs]e", "1.0 2.0"),
    ("eupl", "european", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("gpl", "general", "(?:gnu )?general public licen[cs]e", "1.0 2.0 3.0"),
    ("isc", "isc", "isc licen[cs]e", ""),
    ("lgpl", "general", "(?:gnu )?(?:lesser|library) general public licen[cs]e", "2.0 2.1 3.0"),
    ("lppl", "latex", "latex project public licen[cs]e", "1.0 1.1 1.2 1.3"),
    ("mit", "mit expat x11", "(?:mit|expat|x11) licen[cs]e", ""),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e", ""),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e", ""),
    ("ncsa", "ncsa", "(?:university of illinois/)?ncsa open source licen[cs]e", ""),
    ("odbl", "database", "open database licen[cs]e", "1.0"),
    ("ofl", "font", "(?:sil )?open font licen[cs]e", "1.0 1.1"),
    ("osl", "software", "open software licen[cs]e", "1.0 2.0 2.1 3.0"),
    ("openssl", "openssl", "openssl licen[cs]e", ""),
    ("php", "php", "php licen[cs]e", "3.0 3.01"),
    ("postgresql", "postgresql", "postgresql licen[cs]e", ""),
    ("psf", "python", "python software foundation licen[cs]e", "2.0"),
    ("public-domain", "domain", "public domain", ""),
    ("unlicense", "unlicense", "unlicense", ""),
    ("upl", "permissive", "universal permissive licen[cs]e", "1.0"),
    ("w3c", "w3c", "w3c software(?: notice and)? licen[cs]e", ""),
    ("wtfpl", "wtfpl", "wtfpl", "1.0 2.0"),
    ("zlib", "zlib", "zlib(?:/libpng)? licen[cs]e", ""),
    ("zpl", "zope", "zope public licen[cs]e", "1.1 2.0 2.1"),
]
#: First words of licences that often stand without their name: label, keyword, and words between which any marks may stand.
TEXTS = [
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("isc", "permission", "permission to use copy modify and(?:[\\W_]+or)? distribute this software for any purpose"),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain"),
]
#: Ways of stating a licence, the surest first: text before the name, and how sure the rule is.
TAG, GRANT, NAME = (
    (r"spdx-licen[cs]e-identifier:\s*", 1.0),
    (r"(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?", 0.9),
    ("", 0.6),
)
#: Tags of later versions of the list say whether later versions of the licence apply too.
TAG_ENDS = r"(?:-only|-or-later|\+)?(?![\w-])"
#: Every match of a tag holds this.
TAG_KEYWORD = "spdx-licen"
#: A text without any of these has no licence statement.
GATE = r"(?i)licen[cs]e|rights[\W_]+reserved|public[\W_]+domain|cc[\W_]+by|creative\s+commons|cc0|bsd|[23]-clause|apache|wtfpl|cecill|beer-?ware|hereby\s+granted|permission\s+to\s+use|redistribution\s+and\s+use|unencumbered"

#: Phrases that are searched word by word: label and words.
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]
PHRASE_CONFIDENCE = 0.5
_IN_WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"
_WORD = f"[{_IN_WORD}]+"


def signature_rules() -> list[tuple[str, str, int, float, str]]:
    """Keywords, label, priority (the lowest wins), confidence and regular expression of every rule."""
    rules = []
    for label, keywords, name, versions in FAMILIES:
        for version in [*versions.split(), ""]:
            number = version.replace(".0", r"(?:\.0)?").replace("(?:\\.0)?1", r"\.01") if version else ""
            suffix = rf"(?:,? (?:version|ver\.?|v\.?))?[ -]?{number}(?![.]?\d)" if version else r"\b"
            full = f"{label}-{version}" if version else label
            for priority, (lead, confidence) in enumerate((TAG, GRANT, NAME)):
                body = full.replace(".", r"\.") + TAG_ENDS if lead == TAG[0] else name + suffix
                rules.append((TAG_KEYWORD if lead == TAG[0] else keywords, full, 2 * priority + (not version), confidence, r"(?i)\b" + (lead + body).replace(" ", r"\s+")))
    for label, keyword, text in TEXTS:
        rules.append((keyword, label, 1, 0.9, r"(?i)\b" + text.replace(" ", r"[\W_]+") + r"\b"))
    return rules


def _rules_by_keywords() -> Column:
    rules: dict[str, list[Column]] = {}
    for keywords, label, priority, confidence, regex in signature_rules():
        rules.setdefault(keywords, []).append(F.struct(
            F.lit(label).alias("label"), F.lit(priority).alias("priority"), F.lit(confidence).alias("confidence"), F.lit(regex).alias("regex")))
    return F.array(*(F.struct(F.array(*map(F.lit, k.split())).alias("keywords"), F.array(*rs).alias("rules")) for k, rs in rules.items()))


def _places(text: Column, rule: Column) -> Column:
    """Every match of a rule: its first character and the one after its last, label, priority and confidence."""
    between, found = F.split(text, rule["regex"], -1), F.regexp_extract_all(text, rule["regex"], F.lit(0))
    total = lambda parts, n: F.aggregate(F.slice(parts, F.lit(1), n), F.lit(0), lambda s, x: s + F.length(x))
    return F.transform(found, lambda match, i: F.struct(
        (total(between, i + 1) + total(found, i)).alias("first"), (total(between, i + 1) + total(found, i + 1)).alias("past"),
        rule["label"].alias("label"), rule["priority"].alias("priority"), rule["confidence"].alias("confidence")))


def detections(text: Column) -> Column:
    """All matches of all rules with a keyword that is in the text, but for those that lie within a longer or stronger one."""
    with_keyword = F.filter(_rules_by_keywords(), lambda group: F.exists(group["keywords"], lambda word: F.contains(F.lower(text), word)))
    matching = F.flatten(F.transform(with_keyword, lambda group: F.filter(group["rules"], lambda rule: F.regexp_like(text, rule["regex"]))))
    return F.flatten(F.transform(matching, lambda rule: _places(text, rule)))


def suppress_contained(found: Column) -> Column:
    """Drops detections that lie within a longer one, or have the same place as one of a lower priority number."""
    beaten = lambda one: F.exists(found, lambda other: (
        (other["first"] <= one["first"]) & (other["past"] >= one["past"])
        & ((other["past"] - other["first"] > one["past"] - one["first"]) | (other["priority"] < one["priority"]))))
    return F.filter(found, lambda one: ~beaten(one))


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds n_words, n_base, first_word, last_word, base_labels, licenses, labels and score to every row.

    n_base counts the places of PHRASES, first_word and last_word are the smallest
    and largest word number at which one starts (null if none does).  licenses holds
    the detections with their places in characters; labels joins their labels and
    those of the phrases; score is the highest confidence, 0 without a label.  A
    null text is empty.  Columns of ``docs`` with the new names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    count = lambda part: F.regexp_count(part, F.lit(_WORD))
    gate = F.regexp_like(text, F.lit(GATE))
    empty = "array<struct<first:int,past:int,label:string,priority:int,confidence:double>>"
    phrases = []
    for label, phrase in PHRASES:
        regex = f"(?i)(?<![{_IN_WORD}])" + f"[^{_IN_WORD}]+".join(phrase.split()) + f"(?![{_IN_WORD}])"
        parts = F.split(text, regex, -1)
        phrases.append(F.struct(
            F.lit(label).alias("label"), (F.size(parts) - 1).alias("n"), count(parts[0]).alias("first"),
            (F.col("n_words") - count(F.element_at(parts, -1)) - len(phrase.split())).alias("last")))
    docs = docs.withColumn("n_words", count(text).cast("long"))
    docs = docs.withColumn("_phrases", F.when(gate, F.filter(F.array(*phrases), lambda p: p["n"] > 0)))
    docs = docs.withColumn("licenses", F.when(gate, detections(text)).otherwise(F.array().cast(empty)))
    docs = docs.withColumn("licenses", suppress_contained(F.col("licenses")))
    base = F.coalesce(F.col("_phrases.label"), F.array().cast("array<string>"))
    return docs.withColumns({
        "n_base": F.coalesce(F.aggregate("_phrases", F.lit(0), lambda n, p: n + p["n"]), F.lit(0)).cast("long"),
        "first_word": F.array_min("_phrases.first").cast("long"),
        "last_word": F.array_max("_phrases.last").cast("long"),
        "base_labels": F.array_join(F.array_sort(base), ","),
        "labels": F.array_join(F.array_sort(F.array_union(base, F.col("licenses.label"))), ","),
        "score": F.greatest(F.coalesce(F.array_max("licenses.confidence"), F.lit(0.0)), F.when(F.size(base) > 0, PHRASE_CONFIDENCE).otherwise(0.0)),
    }).drop("_phrases")
