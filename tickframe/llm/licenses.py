"""License statements found by ordered signature rules.

A rule is a pattern over a text's words, a keyword that the text must hold for
the pattern to be tried, and a priority.  Fixed phrases come first, then
sentences of the license texts themselves.  After them every license name is
combined with every way to state a license, from a full grant down to a bare
mention.  A detection is dropped when one of a higher priority, or a longer one
of the same, covers its words, so "licensed under the GNU Lesser General Public
License version 3" isn't also reported as a mention of the General Public License.

Everything runs as SQL expressions on each row.  Only texts with a keyword get
past a first search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import earlier_sums, let

#: Fixed phrases and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, keyword and name (as a pattern over lower-case words) of each license.
LICENSES = [
    ("agpl-3", "affero", "(?:gnu )?affero general public license(?: version)?(?: v?3(?: 0)?)?"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license(?: version)? v?2 1"),
    ("lgpl-3", "lesser", "(?:gnu )?lesser general public license(?: version)? v?3(?: 0)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license"),
    ("gpl-2", "general public", "(?:gnu )?general public license(?: version)? v?2(?: 0)?"),
    ("gpl-3", "general public", "(?:gnu )?general public license(?: version)? v?3(?: 0)?"),
    ("gpl", "general public", "(?:gnu )?general public license"),
    ("gpl-2", "gpl", "(?:gnu )?gpl ?(?:version )?v?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl ?(?:version )?v?3(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?(?:version )?v?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl ?(?:version )?v?3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl-3", "agpl", "(?:gnu )?agpl ?(?:version )?(?:v?3(?: 0)?)?"),
    ("gfdl", "gfdl", "(?:gnu )?gfdl(?: v?1 [1-3])?"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation license(?: version)?(?: 1 [1-3])?"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? v?2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("mit", "mit", "mit"),
    ("mit-0", "mit", "mit (?:no attribution|0)"),
    ("bsd-2", "bsd", "(?:2|two) clause bsd|(?:simplified|freebsd) bsd|bsd (?:2|two) clause"),
    ("bsd-3", "bsd", "(?:3|three) clause bsd|(?:new|modified|revised) bsd|bsd (?:3|three) clause"),
    ("bsd-4", "bsd", "(?:4|four) clause bsd|original bsd|bsd (?:4|four) clause"),
    ("bsd-0", "bsd", "(?:0|zero) clause bsd|bsd (?:0|zero) clause"),
    ("bsd-0", "0bsd", "0bsd"),
    ("mpl-2", "mpl", "mpl ?(?:version )?v?2(?: 0)?"),
    ("mpl-1.1", "mpl", "mpl ?(?:version )?v?1 1"),
    ("epl-2", "epl", "epl ?(?:version )?v?2(?: 0)?"),
    ("epl-1", "epl", "epl ?(?:version )?v?1(?: 0)?"),
    ("cddl-1", "cddl", "cddl(?: v?1 [01])?"),
    ("eupl-1.2", "eupl", "eupl(?: v?1 2)?"),
    ("ofl-1.1", "ofl", "ofl(?: v?1 1)?"),
    ("odbl-1", "odbl", "odbl(?: v?1 0)?"),
    ("boost-1", "bsl", "bsl 1 0"),
    ("artistic-2", "artistic", "artistic 2 0"),
    ("mpl-2", "mozilla", "mozilla public license(?: version)?(?: v?2(?: 0)?)?"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version)? 1 1"),
    ("epl-2", "eclipse", "eclipse public license(?: version)? v?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public license(?: version)? v?1(?: 0)?"),
    ("edl-1", "eclipse", "eclipse distribution license(?: version)?(?: v?1(?: 0)?)?"),
    ("cddl-1", "common development", "common development and distribution license(?: version)?(?: 1 0)?"),
    ("cpl-1", "common public", "common public license(?: version)?(?: 1 0)?"),
    ("eupl-1.2", "european union", "european union public licen[cs]e(?: version)?(?: v? ?1 2)?"),
    ("cecill", "cecill", "cecill(?: [bc])?"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("boost-1", "boost", "boost software license(?: version)?(?: 1 0)?"),
    ("artistic-2", "artistic", "artistic license(?: version)?(?: 2(?: 0)?)?"),
    ("python-2", "python", "(?:python software foundation|psf|python)(?: license)?(?: version)? 2(?: 0)?"),
    ("php-3", "php", "php license(?: version)?(?: 3(?: 0[01])?)?"),
    ("ruby", "ruby", "ruby"),
    ("openssl", "openssl", "openssl"),
    ("postgresql", "postgresql", "postgresql"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl-1.1", "open font", "(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("odbl-1", "open database", "open (?:data commons )?(?:open )?database license(?: version)?(?: 1 0)?"),
    ("odc-by-1", "data commons", "open data commons attribution license(?: version)?(?: 1 0)?"),
    ("pddl-1", "public domain dedication", "public domain dedication and license(?: version)?(?: 1 0)?"),
    ("ogl-3", "open government", "open government licen[cs]e(?: version)?(?: v?3(?: 0)?)?"),
    ("ms-pl", "microsoft public", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal license"),
    ("upl-1", "universal permissive", "universal permissive license(?: version)?(?: 1 0)?"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", "cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", "creative commons", "creative commons attribution(?: [1-4] [05])?(?: international)?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv\\w*(?: [1-4] [05])?"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: [1-4] [05])?"),
]

_BSD = "redistribution and use in source and binary forms with or without modification are permitted"
_PUBLISHED = "general public license as published by the free software foundation (?:either )?version"
#: Label, keyword and pattern of sentences that stand in the texts of licenses.
SENTENCES = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("boost-1", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-2", "redistribution", _BSD),
    ("bsd-3", "redistribution", _BSD + "(?: [^ ]++){0,160}? neither the name of"),
    ("bsd-4", "all advertising materials", _BSD + "(?: [^ ]++){0,120}? all advertising materials(?: [^ ]++){0,80}? neither the name of [^ ]++"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0-1", "neighboring rights", "waived all copyright and related or neighboring rights"),
    ("gpl-2", "free software foundation", f"gnu {_PUBLISHED} 2"),
    ("gpl-3", "free software foundation", f"gnu {_PUBLISHED} 3"),
    ("lgpl-2.1", "free software foundation", f"gnu lesser {_PUBLISHED} 2 1"),
    ("lgpl-3", "free software foundation", f"gnu lesser {_PUBLISHED} 3"),
    ("agpl-3", "free software foundation", f"gnu affero {_PUBLISHED} 3"),
]

#: Ways to state a license, from the highest priority on: how sure a detection
#: is, and its words around the name.
STATEMENTS = [
    (0.95, " (?:licensed|released|distributed|published|provided|available|covered)(?: \\w+)? under (?:the |an? )?(?:terms of the )?(?:{})(?: licen[cs]e)?"),
    (0.9, " spdx license identifier (?:{})"),
    (0.8, " (?:license|licence|licensing|copyright)(?: is| type| name)? (?:{})"),
    (0.7, " (?:{}) licen[cs]e"),
]
#: Names of at least two words are also found without a statement.
MENTION = (0.5, " (?:{})")

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def signature_rules() -> list[tuple[int, float, str, str, str]]:
    """Priority (0 is highest), score, keyword, pattern and label of every rule."""
    rules = [(0, 1.0, phrase, f" {phrase}(?= )", label) for phrase, label in PHRASES.items()]
    rules += [(1, 0.98, keyword, f" {sentence}(?= )", label) for label, keyword, sentence in SENTENCES]
    for label, keyword, name in LICENSES:
        forms = STATEMENTS + [MENTION] * (" " in keyword or "public" in name)
        rules += [
            (i, score, keyword, form.format(name) + "(?= )", label) for i, (score, form) in enumerate(forms, start=2)
        ]
    return rules


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _places(text: Column, pattern: Column) -> Column:
    """First and next-after-last word of every match, in a text whose words each follow one space."""

    def place(step: Column, before: Column) -> Column:
        start = (before + step["gap"]).cast("int")
        return F.struct(start.alias("start"), (start + step["words"]).alias("end"))

    def places(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
        steps = F.zip_with(gaps, hits, lambda gap, hit: F.struct(_spaces(gap).alias("gap"), _spaces(hit).alias("words")))
        return let(steps, lambda steps: F.zip_with(
            steps, earlier_sums(F.transform(steps, lambda step: step["gap"] + step["words"])), place
        ))

    # Most rules match nothing; null stands for no places.
    return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda hits: F.when(F.size(hits) > 0, places(hits)))


def _uncovered(found: Column, tiers: int) -> Column:
    """Labels and best score of the detections that no other covers.

    A detection is covered by one of a higher priority that is equal or
    longer, or by a longer one of the same priority.

    In order of start, the longer first, only an earlier detection can cover
    a later one, so the first with the farthest end is all there is to
    remember of each priority.
    """
    ordered = F.array_sort(F.transform(found, lambda x: F.struct(x["start"].alias("start"), (-x["end"]).alias("back"), x["priority"].alias("priority"), x["label"].alias("label"), x["score"].alias("score"))))
    far = F.struct(F.lit(0).alias("end"), F.lit(0).alias("start"))
    start = F.struct(
        F.array_repeat(far, tiers).alias("far"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score")
    )

    def add(state: Column, x: Column) -> Column:
        end = -x["back"]
        same = F.element_at(state["far"], x["priority"] + 1)
        covered = (
            F.exists(F.slice(state["far"], F.lit(1), x["priority"]), lambda e: e["end"] >= end)
            | (same["end"] > end)
            | ((same["end"] == end) & (same["start"] < x["start"]))
        )
        own = F.struct(end.alias("end"), x["start"].alias("start"))
        return F.struct(
            F.transform(state["far"], lambda e, i: F.when((i == x["priority"]) & (end > e["end"]), own).otherwise(e)).alias("far"),
            F.when(covered, state["labels"]).otherwise(F.array_union(state["labels"], F.array(x["label"]))).alias("labels"),
            F.when(covered, state["score"]).otherwise(F.greatest(state["score"], x["score"])).alias("score"),
        )

    return F.aggregate(ordered, start, add, lambda state: F.struct(state["labels"], state["score"]))


def license_labels(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licenses stated in every text.

    Returns id, ``n_words``, ``n_base`` (places of the fixed phrases),
    ``first_word`` and ``last_word`` (the smallest and largest start of these
    places, in words from 0, else null), ``base_labels`` (their labels),
    ``labels`` (with those of all rules that stand) and ``score`` (how sure
    the best detection is; 0 without any).  Labels are distinct, sorted and joined
    by commas.

    Words are runs of ASCII letters and digits and of all other characters;
    A-Z count as lower case.  A null text is an empty one: it has no words and
    no labels.  Very long texts are searched whole, in time about proportional
    to their length and number of detections.  Rows are judged one by one, so repeated rows give repeated
    results.  Other columns are not looked at.
    """
    rules = signature_rules()
    table = F.array(*(
        F.struct(F.lit(p).alias("priority"), F.lit(s).alias("score"), F.lit(k).alias("keyword"), F.lit(r).alias("pattern"), F.lit(l).alias("label"))
        for p, s, k, r, l in rules
    ))
    # The longest word of each keyword is the rarest, more or less.
    keywords = sorted({max(keyword.split(), key=len) for _, keyword, _ in LICENSES + SENTENCES})
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = docs.select(
        F.col(id_column),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        # The keyword search comes first; texts without any are not looked at again.
        F.when(text.rlike(f"(?i)(?<![a-z0-9])(?:{'|'.join(keywords)})"), text).alias("text"),
    ).withColumn("words", F.translate(F.concat(F.lit(" "), F.regexp_replace("text", SEPARATORS, " "), F.lit(" ")), UPPER, LOWER))
    words = F.regexp_replace("words", "^ +", " ")
    place = "array<struct<start:int,end:int,priority:int,label:string,score:double>>"
    tried = F.filter(table, lambda r: F.contains(F.col("words"), r["keyword"]))
    found = F.flatten(F.transform(tried, lambda r: F.transform(
        F.coalesce(_places(F.col("words"), r["pattern"]), F.array().cast("array<struct<start:int,end:int>>")),
        lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), r["priority"].alias("priority"), r["label"].alias("label"), r["score"].alias("score")),
    )))
    found = F.coalesce(F.when(F.col("words").isNotNull(), found), F.array().cast(place))
    base = F.filter("found", lambda x: x["priority"] == 0)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return (
        lines.withColumn("words", words)
        .withColumn("found", found)
        .withColumn("base", base)
        .withColumn("kept", _uncovered(F.col("found"), len(STATEMENTS) + 3))
        .select(
            id_column,
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min(F.col("base.start")).cast("long").alias("first_word"),
            F.array_max(F.col("base.start")).cast("long").alias("last_word"),
            joined(F.col("base.label")).alias("base_labels"),
            joined(F.concat(F.col("base.label"), F.col("kept.labels"))).alias("labels"),
            F.col("kept.score").alias("score"),
        )
    )
