"""Find the licences that texts name, by ordered signature rules.

A text's words are first joined into one string.  Texts without a word that
notices of licences hold (``MENTIONS``) are settled by that search alone.  In the others
every such word is looked at with the words around it:

1. A rule is tried if the passage holds the rule's keyword.  Rules are ordered, and
   the first that matches around the word names its licence and the words it covers.
2. Of a text's detections, one whose words lie within those of another is dropped:
   "General Public License" inside "Lesser General Public License" says nothing of its own.

``FAMILIES`` lists licences with their keyword and the wording of their name.  ``signatures`` makes
the rules from it: every licence can be granted, be a title, or be an identifier.

Everything is a Spark expression on one row.  Nothing is shuffled, and
the work grows with the number of words.

Defined results: a null or empty text has no words, no labels and score 0; repeated
rows are treated alike; texts are searched whole.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that are always reported, wherever their words follow each other, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Words that every notice of a licence holds.
MENTIONS = ["license", "licence", "licensed", "licenced", "licenses", "unlicense", "copyright", "copyrighted", "copyleft",
            "reserved", "spdx", "cc", "cc0", "gpl", "gplv2", "gplv3", "lgpl", "agpl", "domain", "proprietary", "wtfpl"]

#: Words on either side of a mention that a rule can see.
AROUND = 12

#: Licences from the most to the least specific: label, keyword, and wording of the name (a regular expression).
FAMILIES = """
agpl-3.0          | affero       | (?:gnu )?affero general public
lgpl-2.1          | lesser       | (?:gnu )?lesser general public
lgpl-2.0          | library      | (?:gnu )?library general public
gfdl              | documentation| (?:gnu )?free documentation
gpl               | general      | (?:gnu )?general public
apache            | apache       | apache(?: software)?
mit-0             | attribution  | mit no attribution
mit               | mit          | (?:mit|expat|x11)
bsd-4-clause      | bsd          | (?:bsd 4 clause|original bsd|4 clause bsd)
bsd-3-clause      | bsd          | (?:bsd 3 clause|new bsd|modified bsd|revised bsd|3 clause bsd)
bsd-2-clause      | bsd          | (?:bsd 2 clause|simplified bsd|freebsd|2 clause bsd)
0bsd              | bsd          | (?:zero clause bsd|bsd zero clause|0bsd)
bsd               | bsd          | (?:berkeley software distribution|bsd)
mpl               | mozilla      | mozilla public
epl               | eclipse      | eclipse public
edl-1.0           | eclipse      | eclipse distribution
cddl              | development  | common development and distribution
cpl-1.0           | common       | common public
cpal-1.0          | attribution  | common public attribution
ipl-1.0           | ibm          | ibm public
eupl              | european     | european union public
osl               | open         | open software
afl               | academic     | academic free
artistic          | artistic     | artistic
isc               | isc          | isc
zlib              | zlib         | (?:zlib|zlib libpng)
libpng            | libpng       | libpng
bsl-1.0           | boost        | boost software
busl-1.1          | business     | business source
python-2.0        | python       | python(?: software foundation)?
php               | php          | php
ruby              | ruby         | ruby
perl              | perl         | perl(?: 5)?
openssl           | openssl      | openssl
openldap          | openldap     | openldap public
postgresql        | postgresql   | postgresql
curl              | curl         | curl
ncsa              | illinois     | university of illinois(?: ncsa)?(?: open source)?
w3c               | w3c          | w3c software(?: notice and)?
ofl-1.1           | font         | (?:sil )?open font
ms-pl             | microsoft    | microsoft public
ms-rl             | microsoft    | microsoft reciprocal
apsl              | apple        | apple public source
npl               | netscape     | netscape public
qpl               | public       | q public
sleepycat         | sleepycat    | sleepycat
unlicense         | unlicense    | the unlicense
sspl              | server       | server side public
elastic-2.0       | elastic      | elastic
mulan-psl         | mulan        | mulan permissive software
cecill            | cecill       | cecill(?: free software)?
lppl              | latex        | latex project public
naist             | naist        | naist
vim               | vim          | vim
upl-1.0           | universal    | universal permissive
bluesky-oak       | blue         | blue oak model
odbl              | database     | open (?:data commons )?(?:open )?database
odc-by            | commons      | open data commons attribution
pddl              | dedication   | public domain dedication and
cdla              | community    | community data
open-government   | government   | open government
etalab            | ouverte      | (?:etalab )?(?:licence )?ouverte
openrail          | openrail     | (?:bigscience |creativeml )?(?:open rail|openrail)(?: m)?
llama             | llama        | llama(?: [23])?(?: community)?
gemma             | gemma        | gemma(?: terms of)?
cc-by-nc-nd       | noderivs     | creative commons attribution noncommercial no ?deriv(?:ative)?s
cc-by-nc-sa       | sharealike   | creative commons attribution non ?commercial share ?alike
cc-by-nc          | attribution  | creative commons attribution non ?commercial
cc-by-sa          | attribution  | creative commons attribution share ?alike
cc-by-nd          | attribution  | creative commons attribution no ?deriv(?:ative)?s
cc-by             | attribution  | creative commons attribution
cc                | creative     | creative commons
"""

#: Notices with a wording of their own: label, keyword, confidence, and a pattern with ``<`` before the word of ``MENTIONS``.
NOTICES = """
cc0               | cc0          | 0.9 | <cc0(?: 1 0)?
cc-by-nc-nd       | nd           | 0.9 | <cc by nc nd(?: [1-4] 0)?
cc-by-nc-sa       | sa           | 0.9 | <cc by nc sa(?: [1-4] 0)?
cc-by-nc          | nc           | 0.9 | <cc by nc(?: [1-4] 0)?
cc-by-sa          | sa           | 0.9 | <cc by sa(?: [1-4] 0)?
cc-by-nd          | nd           | 0.9 | <cc by nd(?: [1-4] 0)?
cc-by             | by           | 0.9 | <cc by(?: [1-4] 0)?
agpl-3.0          | agpl         | 0.8 | (?:gnu )?<agpl(?: v? ?3(?: 0)?)?
lgpl              | lgpl         | 0.8 | (?:gnu )?<lgpl(?: v? ?[23](?: [01])?)?
gpl               | gpl          | 0.8 | (?:gnu )?<gpl(?:v[23])?(?: v? ?[123](?: 0)?)?(?: or later)?
wtfpl             | wtfpl        | 0.9 | <wtfpl
unlicense         | unlicense    | 0.9 | <unlicense
public-domain     | public       | 0.7 | (?:released|dedicated|placed|is) (?:in|into|to) the public <domain
public-domain     | public       | 0.4 | public <domain
copyleft          | copyleft     | 0.4 | <copyleft
proprietary       | confidential | 0.8 | <proprietary and confidential
proprietary       | confidential | 0.8 | confidential and <proprietary
reserved          | all          | 0.6 | all rights <reserved
reserved          | some         | 0.4 | some rights <reserved
copyright         | copyright    | 0.3 | <copyright(?:ed)?(?: c)?(?: [12][0-9]{3})*
"""

_UNDER = r"(?: [^ ]+){0,4} under (?:the )?(?:terms of (?:the )?)?"
_LICENSE = "<licen[cs]es?"
_VERSION = r"(?: (?:version |v)?[0-9]+(?: [0-9]+)?)?(?: or(?: [^ ]+){0,3} later)?"


def signatures() -> list[tuple[str, str, float, str]]:
    """All rules in order: label, keyword, confidence, and pattern."""
    families = [re.split(r"\s*\|\s*", line, maxsplit=2) for line in FAMILIES.strip().split("\n")]
    notices = [re.split(r"\s*\|\s*", line, maxsplit=3) for line in NOTICES.strip().split("\n")]
    identifier = lambda label: re.sub("[^a-z0-9]+", " ", label)
    return [
        *[(label, "identifier", 1.0, f"<spdx license identifier {identifier(label)}") for label, _, _ in families],
        *[(label, word, 0.95, f"<licen[cs]ed{_UNDER}{name}(?: licen[cs]e)?{_VERSION}") for label, word, name in families],
        *[(label, word, 0.9, f"(?:released|distributed|available|published|provided){_UNDER}{name} {_LICENSE}{_VERSION}")
          for label, word, name in families],
        *[(label, word, 0.7, f"{name} {_LICENSE}{_VERSION}") for label, word, name in families],
        *[(label, word, float(confidence), pattern) for label, word, confidence, pattern in notices],
    ]


def _first_match(passage: str) -> str:
    """SQL for the first rule that matches a passage: its rank, label, confidence, and the words it covers."""
    cases = []
    for rank, (label, word, confidence, pattern) in enumerate(signatures()):
        whole = f"'(?<![^ ])(?:{pattern})(?![^ ])'"
        cases.append(f"WHEN contains({passage}, '{word}') AND {passage} RLIKE {whole} THEN named_struct('rank', {rank}, "
                     f"'label', '{label}', 'confidence', {confidence}D, 'covers', regexp_extract({passage}, {whole}, 0))")
    return f"CASE {' '.join(cases)} END"


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, and the licences that its text names.

    ``n_words`` counts words; ``n_base``, ``first_word`` and ``last_word`` count and place the ``PHRASES``, whose labels
    are in ``base_labels``.  ``labels`` holds those and the rules' labels; ``score`` is the confidence of
    the surest detection.
    """
    # every word gets a space of its own on either side, so that phrases next to each other share none;
    # outside ASCII lower() changes letters into letters only, which leaves words and phrases as they are
    spread = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", "  "))
    found = docs.select("doc_id", F.when(spread != "", F.concat(F.lit(" "), spread, F.lit(" "))).otherwise("").alias("spread"))
    found = found.withColumn("n_words", (_spaces(F.col("spread")) / 2).cast("long"))

    places = {}
    for phrase, label in PHRASES.items():
        key = F.lit(f" {phrase.replace(' ', '  ')} ")
        removed = F.octet_length("spread") - F.octet_length(F.replace("spread", key, F.lit("")))
        before = _spaces(F.substring_index("spread", f" {phrase.replace(' ', '  ')} ", 1)) / 2
        after = _spaces(F.substring_index("spread", f" {phrase.replace(' ', '  ')} ", -1)) / 2
        places[label] = F.when(F.contains("spread", key), F.struct(
            (removed / F.octet_length(key)).cast("long").alias("n"), before.cast("long").alias("first"),
            (F.col("n_words") - after - len(phrase.split())).cast("long").alias("last"), F.lit(label).alias("label")))
    found = found.withColumn("phrases", F.array_compact(F.array(*places.values())))

    mentioned = F.col("spread").rlike(f" (?:{'|'.join(MENTIONS)}) ")
    found = found.withColumn("words", F.when(mentioned, F.split(F.trim("spread"), "  ")).otherwise(F.array().cast("array<string>")))
    found = found.withColumn("at", F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(MENTIONS), i))))
    words = lambda start, length: F.slice("words", start + 1, length)
    found = found.withColumn("passages", F.transform("at", lambda i: F.struct(i.alias("at"), F.concat_ws(
        " ", words(F.greatest(i - AROUND, F.lit(0)), F.least(i, F.lit(AROUND))),
        F.concat(F.lit("<"), F.get("words", i)), words(i + 1, F.lit(AROUND))).alias("text"))))
    found = found.withColumn("matches", F.expr(
        f"filter(transform(passages, p -> named_struct('at', p.at, 'rule', {_first_match('p.text')})), m -> m.rule IS NOT NULL)"))

    def interval(m: Column) -> Column:
        start = m["at"] - _spaces(F.substring_index(m["rule"]["covers"], "<", 1))
        return F.struct(start.alias("start"), (-start - _spaces(m["rule"]["covers"])).alias("minus_last"),
                        m["rule"]["rank"].alias("rank"), m["rule"]["label"].alias("label"), m["rule"]["confidence"].alias("confidence"))

    def keep(kept: Column, d: Column) -> Column:
        return F.when(-d["minus_last"] <= kept["last"], kept).otherwise(F.struct(
            (-d["minus_last"]).alias("last"), F.array_union(kept["labels"], F.array(d["label"])).alias("labels"),
            F.greatest(kept["score"], d["confidence"]).alias("score")))

    # sorted by start, the longest first, a detection lies within another if an earlier one reaches as far
    none = F.expr("named_struct('last', -1, 'labels', cast(array() as array<string>), 'score', 0D)")
    found = found.withColumn("kept", F.reduce(F.array_sort(F.transform("matches", interval)), none, keep))
    base = F.array_sort(F.transform("phrases", lambda p: p["label"]))
    return found.select(
        "doc_id", "n_words", F.reduce("phrases", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["last"])).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("kept.labels"))), ",").alias("labels"),
        F.greatest("kept.score", F.when(F.size("phrases") > 0, 0.4).otherwise(0.0)).alias("score"))
