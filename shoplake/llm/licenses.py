"""Find licence notices in texts with ordered signature rules, as DataFrame expressions only.

Rules know licences by name, in the ways in which notices invoke them, and by characteristic sentences of their texts
and file headers. A rule is a pattern over a text's words with a keyword, a label and a priority. Only texts that could
hold a notice are put into word form, and only rules whose keyword the text holds are tried. Detections that lie within one of equal or
higher priority are suppressed, so "licensed under the mit license" isn't reported as a bare "mit license" too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.license_texts import signatures

#: Phrases that are always counted, wherever they stand, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_VERSION = r"(?: version| v)?"
#: Label, keyword, and the licence's names as they read in words. Versions are words of digits: 2.0 reads "2 0".
FAMILIES = [
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd)(?: license)?"),
    ("afl-3.0", "academic", rf"academic free license{_VERSION} 3 0"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public license{_VERSION} 3(?: 0)?"),
    ("apache-1.1", "apache", rf"apache(?: software)? license{_VERSION} 1 1"),
    ("apache-2.0", "apache", rf"apache(?: software)? license{_VERSION} 2(?: 0)?"),
    ("artistic-2.0", "artistic", rf"artistic license{_VERSION} 2 0"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd) license"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) license"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd) license"),
    ("bsl-1.0", "boost", rf"boost software license{_VERSION}(?: 1 0)?"),
    ("busl-1.1", "business", rf"business source license{_VERSION}(?: 1 1)?"),
    ("cc-by", "cc", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "creative", r"creative commons attribution(?: [1-4] [05])?(?: international)?(?: license)?"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial(?: [1-4] [05])?(?: international)?(?: license)?"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike(?: [1-4] [05])?(?: international)?(?: license)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cddl-1.0", "distribution", rf"common development and distribution license{_VERSION}(?: 1 [01])?"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)? license(?: agreement)?"),
    ("cpl-1.0", "common", rf"common public license{_VERSION}(?: 1 0)?"),
    ("ecl-2.0", "educational", rf"educational community license{_VERSION}(?: 2 0)?"),
    ("epl-1.0", "eclipse", rf"eclipse public license{_VERSION} 1 0"),
    ("epl-2.0", "eclipse", rf"eclipse public license{_VERSION} 2 0"),
    ("eupl-1.2", "european", rf"european union public licen[cs]e{_VERSION}(?: 1 [12])?"),
    ("gfdl", "documentation", rf"(?:gnu )?free documentation license{_VERSION}(?: 1 [123])?"),
    ("gpl-2.0", "general", rf"(?:gnu )?general public license{_VERSION} 2(?: 0)?"),
    ("gpl-3.0", "general", rf"(?:gnu )?general public license{_VERSION} 3(?: 0)?"),
    ("isc", "isc", r"isc license"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public license{_VERSION} 2 1"),
    ("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public license{_VERSION} 3(?: 0)?"),
    ("mit", "mit", r"mit(?: x11)? license"),
    ("mit", "expat", r"expat(?: x11)? license"),
    ("mpl-1.1", "mozilla", rf"mozilla public license{_VERSION} 1 1"),
    ("mpl-2.0", "mozilla", rf"mozilla public license{_VERSION} 2 0"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("odbl-1.0", "database", rf"open (?:data commons open )?database license{_VERSION}(?: 1 0)?"),
    ("ofl-1.1", "font", rf"(?:sil )?open font license{_VERSION}(?: 1 1)?"),
    ("osl-3.0", "open", rf"open software license{_VERSION}(?: 3 0)?"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("proprietary", "reserved", r"all rights reserved"),
    ("psf-2.0", "python", r"python software foundation license(?: version 2)?"),
    ("public-domain", "domain", r"public domain"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl(?: version 2)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
]
#: Ways to invoke a licence, surest first: the words before its name, the words after it, and how sure that makes us.
FORMS = [
    (r"spdx license identifier ", "", 1.0),
    (r"(?:licen[cs]ed|released|distributed|published|available|provided|covered) (?:under|by) (?:the )?(?:terms of (?:the )?)?", "", 0.95),
    (r"(?:subject to|governed by|under) (?:the )?(?:terms (?:and conditions )?of (?:the )?)?", "", 0.85),
    ("", r" (?:applies|terms|text|notice|header)", 0.7),
    ("", "", 0.6),
]
#: A text without any of these holds no notice that a rule could match. They are parts of single words, as the text may
#: have line breaks or signs between words.
GATE = r"(?i)licen[cs]|reserved|domain|creative|(?<![a-z0-9])cc|bsd|wtfpl|software|permi(?:ssion|tted)|redistribut|distributed|warrant|copyright|copied|copy it|prohibited|prominent|supplied as"
#: A licence's own sentences come behind its SPDX name and before other ways to name it.
TEXT_PRIORITY, TEXT_SURE = 1, 0.9

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rules() -> list[tuple[str, str, str, int, float, bool]]:
    """(label, keyword, pattern, priority, confidence, is a phrase) of every rule, the first priority first."""
    made = [(label, keyword, f"{before}{name}{after}", priority, sure, False)
            for priority, (before, after, sure) in enumerate(FORMS) for label, keyword, name in FAMILIES]
    made += [(label, keyword, pattern, TEXT_PRIORITY, TEXT_SURE, False) for label, keyword, pattern in signatures()]
    made += [(label, phrase.split()[0], phrase, len(FORMS), 0.5, True) for phrase, label in PHRASES.items()]
    return [(label, keyword, f"(?<![^ ]){pattern}(?![^ ])", *rest) for label, keyword, pattern, *rest in made]


def _matching_rules(words: Column) -> Column:
    """The rules that match: for each keyword in the text, those of its rules whose pattern is found.

    One pattern for all rules of a keyword, a constant that is compiled once, comes before the single rules.
    """
    names, by_keyword = ("label", "keyword", "pattern", "priority", "sure", "phrase"), {}
    for rule in rules():
        by_keyword.setdefault(rule[1], []).append(rule)
    table = lambda own: F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, rule)]) for rule in own])
    tried = [F.when(F.contains(words, F.lit(keyword)) & words.rlike("|".join(rule[2] for rule in own)), table(own)).otherwise(
        F.filter(table(own[:1]), lambda r: F.lit(False))) for keyword, own in sorted(by_keyword.items())]
    return F.filter(F.flatten(F.array(*tried)), lambda r: F.rlike(words, r["pattern"]))


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """All places where a rule matches. Between words stands one space, so spaces before a match count its first word."""
    steps = F.zip_with(F.split(words, rule.pattern, -1), F.regexp_extract_all(words, rule.pattern, F.lit(0)),
                       lambda gap, found: F.struct(_spaces(gap).alias("gap"), _spaces(found).alias("length"), found.isNotNull().alias("is")))
    start = lambda at, step: at["next"] + step["gap"]
    place = lambda at, step: F.struct(
        start(at, step).cast("long").alias("start"), (start(at, step) + step["length"] + 1).cast("long").alias("end"),
        rule.priority.alias("priority"), rule.label.alias("label"), rule.sure.alias("sure"), rule.phrase.alias("phrase"))
    none = "array<struct<start: bigint, end: bigint, priority: int, label: string, sure: double, phrase: boolean>>"
    return F.aggregate(
        F.filter(steps, lambda s: s["is"]),
        F.struct(F.lit(0).alias("next"), F.array().cast(none).alias("places")),
        lambda at, step: F.struct((start(at, step) + step["length"]).alias("next"), F.concat(at["places"], F.array(place(at, step))).alias("places")),
        lambda at: at["places"])


def _standing(places: Column) -> Column:
    """Places that no earlier or longer place of equal or higher priority contains.

    In order of start, longest first, a place is contained exactly if such a place has already reached its end.
    """
    levels = range(len(FORMS) + 1)
    ordered = F.array_sort(places, lambda a, b: F.coalesce(*[F.when(x < y, -1).when(x > y, 1) for x, y in (
        (a["start"], b["start"]), (b["end"], a["end"]), (a["priority"], b["priority"]), (a["label"], b["label"]))], F.lit(0)))
    reached = lambda at, p: F.greatest(F.lit(-1).cast("long"), *[F.when(p["priority"] >= k, at[f"end{k}"]) for k in levels])
    end = lambda at, p, k: F.when(p["priority"] == k, F.greatest(at[f"end{k}"], p["end"])).otherwise(at[f"end{k}"]).alias(f"end{k}")
    return F.aggregate(
        ordered, F.struct(*[F.lit(-1).cast("long").alias(f"end{k}") for k in levels], F.filter(places, lambda p: F.lit(False)).alias("standing")),
        lambda at, p: F.struct(*[end(at, p, k) for k in levels], F.when(
            reached(at, p) >= p["end"], at["standing"]).otherwise(F.concat(at["standing"], F.array(p))).alias("standing")),
        lambda at: at["standing"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in every text of ``docs`` (doc_id, text), one row per row.

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z. Returns doc_id, n_words, phrases (all
    places of PHRASES) and notices (what stands after suppression); both hold start and end as word numbers from 0,
    priority, label and how sure the rule is. Null and empty texts have no words and empty lists. Repeated rows and
    null ids are scanned like any other; other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    gated = docs.select("doc_id", F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"), F.when(
        text.rlike(GATE), F.trim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), _SEPARATORS, " "))).alias("words"))
    tried = gated.withColumn("tried", F.when(F.col("words").isNotNull(), _matching_rules(F.col("words"))))
    placed = tried.withColumn("places", F.flatten(F.transform("tried", lambda r: _places(F.col("words"), r))))
    return placed.select(
        "doc_id", "n_words", F.coalesce(F.filter("places", lambda p: p["phrase"]), F.array()).alias("phrases"),
        F.coalesce(_standing(F.col("places")), F.array()).alias("notices"))
