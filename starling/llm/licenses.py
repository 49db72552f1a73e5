"""Licence recognition by known sentences and rules on their order.

A text is normalised and cut into sentences.  Sentences that licences are
made of get identifiers, and ordered sequences of identifiers make licences,
the longest rule first.  A sentence that speaks of a licence but isn't known
is counted, so new wordings come to light.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that grant a licence by its name.
GRANT = (r"(?:(?:(?:this work is )?(?:licensed|released|distributed|available) under"
         r"|licenses this file to you under)(?: either(?: of)?)?(?: the terms of)?(?: the| an?)? )")
GPL = r"gnu (?:general public license|gpl)(?: \(gpl\))?,? (?:version |v)?"
LATER = r"(?:\.0)?(?:\+| (?:of the license )?or (?:\(at your option\) )?(?:any )?(?:later|newer))"
FREE = r"this (?:program|library|file|software) is free software.*gnu "
#: What ends a known wording: no further part of a word, name or number.
END = r"(?![\p{L}\p{N}]|[-.][\p{L}\p{N}])"

#: Known licence sentences after normalising: identifier and pattern of the
#: beginning.  The first that fits counts, so longer names stand first.
SENTENCES = {
    "apache2-grant": GRANT + r"apache (software )?(license(?! (version |v)?1)(,? (version |v)?2(\.0)?)?|2(\.0)?)( \(the license\))?",
    "apache2-dashed": GRANT + r"apache-2\.0",
    "apache2-condition": r"you may not use this file except in compliance with the license",
    "apache2-copy": r"you may obtain a copy of the license at.*apache\.org/licenses/license-2\.0",
    "apache2-warranty": r"unless required by applicable law or agreed to in writing.*",
    "mit-named": GRANT + r"mit licen[sc]e",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy.*",
    "mit-notice": r"the above copyright notice and this permission notice (\(.*\) )?shall be included.*",
    "mit-warranty": r"the software is provided as is without warranty of any kind.*",
    "isc-grant": r"permission to use copy modify and(/or)? distribute this software for any purpose.*",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification.*",
    "bsd-source": r"redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-names": r"neither the names? of .* may be used to endorse or promote products.*",
    "gpl2-named-later": GRANT + GPL + "2" + LATER,
    "gpl3-named-later": GRANT + GPL + "3" + LATER,
    "gpl2-named": GRANT + GPL + r"2(\.0)?( only)?",
    "gpl3-named": GRANT + GPL + r"3(\.0)?( only)?",
    "lgpl2.1-free-later": FREE + r"lesser general public license.*version 2\.1" + LATER,
    "lgpl3-free-later": FREE + r"lesser general public license.*version 3" + LATER,
    "agpl3-free-later": FREE + r"affero general public license.*version 3" + LATER,
    "gpl2-free-later": FREE + r"general public license.*version 2" + LATER,
    "gpl3-free-later": FREE + r"general public license.*version 3" + LATER,
    "gpl-free": FREE + r"(lesser )?general public license.*",
    "gpl-later": r".*either version [23](\.[01])? of the license or \(at your option\) any later version",
    "mpl2-grant": r"this source code form is subject to the terms of the mozilla public license.*2\.0",
    "cc-by-nc-sa": GRANT + r"(cc[ -]by-nc-sa|creative commons attribution-noncommercial-sharealike)",
    "cc-by-nc-nd": GRANT + r"(cc[ -]by-nc-nd|creative commons attribution-noncommercial-noderiv(ative)?s)",
    "cc-by-sa": GRANT + r"(cc[ -]by-sa|creative commons attribution-sharealike)",
    "cc-by-nc": GRANT + r"(cc[ -]by-nc|creative commons attribution-noncommercial)",
    "cc-by-nd": GRANT + r"(cc[ -]by-nd|creative commons attribution-noderiv(ative)?s)",
    "cc-by": GRANT + r"(cc[ -]by|creative commons attribution)",
    "cc0": GRANT + r"(cc0|creative commons zero)|(.* )?(cc0|creative commons zero)( 1\.0.*)?$",
}

#: Licences that SPDX tags name, and older names of some.
SPDX = {name.lower(): name for name in (
    "0BSD AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause "
    "BSD-3-Clause BSD-4-Clause BSL-1.0 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 "
    "CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 ECL-2.0 "
    "EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GPL-1.0-or-later GPL-2.0-only GPL-2.0-or-later GPL-3.0-only "
    "GPL-3.0-or-later ISC LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1-only LGPL-2.1-or-later "
    "LGPL-3.0-only LGPL-3.0-or-later MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL NCSA OFL-1.1 OpenSSL "
    "PostgreSQL PSF-2.0 Python-2.0 Unicode-3.0 Unlicense UPL-1.0 Vim WTFPL X11 Zlib").split()}
SPDX |= {old: f"{old.rstrip('+').upper()}-{'or-later' if old[-1] == '+' else 'only'}"
         for kind in ("gpl-2.0", "gpl-3.0", "lgpl-2.0", "lgpl-2.1", "lgpl-3.0", "agpl-3.0")
         for old in (kind, kind + "+")}
#: The expression of a tag.  What follows "and" or "or" must look like a licence's name,
#: as the text after the tag may begin with these words.  The possessive repeat takes a
#: list of any length without recursion.
TAG = (r"^spdx-license-identifier:? ?(\(*[a-z0-9.+-]+\)*(?: with [a-z0-9.+-]+\)*| (?:and|or) \(*"
       r"(?:[a-z0-9]+-[a-z0-9.+-]+|mit|isc|0bsd|zlib|x11|vim|ncsa|wtfpl|openssl|postgresql|unlicense)"
       r"(?![a-z0-9])\)*)*+)")

#: Licences and the sentences that make them, in order; longer rules stand first.
RULES = [
    ("Apache-2.0", ["apache2-grant", "apache2-condition", "apache2-copy", "apache2-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("GPL-2.0-or-later", ["gpl2-named", "gpl-later"]),
    ("GPL-3.0-or-later", ["gpl3-named", "gpl-later"]),
    ("Apache-2.0", ["apache2-grant"]),
    ("Apache-2.0", ["apache2-dashed"]),
    ("MIT", ["mit-named"]),
    ("MIT", ["mit-grant"]),
    ("ISC", ["isc-grant"]),
    ("GPL-2.0-or-later", ["gpl2-named-later"]),
    ("GPL-3.0-or-later", ["gpl3-named-later"]),
    ("GPL-2.0-or-later", ["gpl2-free-later"]),
    ("GPL-3.0-or-later", ["gpl3-free-later"]),
    ("LGPL-2.1-or-later", ["lgpl2.1-free-later"]),
    ("LGPL-3.0-or-later", ["lgpl3-free-later"]),
    ("AGPL-3.0-or-later", ["agpl3-free-later"]),
    ("GPL-2.0-only", ["gpl2-named"]),
    ("GPL-3.0-only", ["gpl3-named"]),
    ("GPL", ["gpl-free"]),
    ("MPL-2.0", ["mpl2-grant"]),
    ("CC-BY", ["cc-by"]),
    ("CC-BY-SA", ["cc-by-sa"]),
    ("CC-BY-NC", ["cc-by-nc"]),
    ("CC-BY-ND", ["cc-by-nd"]),
    ("CC-BY-NC-SA", ["cc-by-nc-sa"]),
    ("CC-BY-NC-ND", ["cc-by-nc-nd"]),
    ("CC0-1.0", ["cc0"]),
]

#: Phrases that open a licence sentence, also where no full stop precedes them.
OPENINGS = (r"this work is licensed|(?<!work is )licensed under|released under|distributed under"
            r"(?! the license is)|licenses this file to you under|available under"
            r"|permission is hereby|permission to use|redistributions? (?:and|of|in)"
            r"|neither the name|the above copyright notice and|the software is provided"
            r"|this (?:program|library|file|software) is free software|this source code form|spdx-license-identifier"
            r"|you may (?:not use|obtain)|unless required by applicable")
#: "Or" and "and" between two licences that are granted together.
ALSO = (r"\b(?:or|and) (?=(?:the )?(?:apache[ -](?:software )?(?:license|2)|mit licen[sc]e|gnu g))"
        r"(?<=(?:licensed|released|distributed|available) under.{0,80} (?:or|and) )")
#: Texts without any of these words hold no known sentence.
HINT = r"(?i)licen[sc]|permission|redistribution|copyright|warrant|creative commons|cc0|cc[ -]by"


def licence_sentences(text: str | Column) -> Column:
    """Sentences of a text that begin like a licence's, normalised, in order."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.,:/()+-]+", " ")
    plain = F.regexp_replace(plain, r"(?<!\d),|,(?!\d)", "")
    # Dashes and slashes that stand alone are punctuation or the marks of a comment.
    plain = F.regexp_replace(plain, r"(?<!\S)[/-]+(?!\S)", "")
    plain = F.regexp_replace(plain, " +", " ")
    plain = F.regexp_replace(plain, r"(?<=\() | (?=\))", "")
    plain = F.regexp_replace(plain, ALSO, "licensed under ")
    marked = F.regexp_replace(plain, f"(?<![^ (])({OPENINGS})", "\n$1")
    pieces = F.split(marked, r"\n|(?<! v)\.(?=\s|$)")
    return F.filter(F.transform(pieces, F.btrim),
                    lambda s: s.rlike(f"^(?:{OPENINGS})|(?:cc0|creative commons zero)"))


def tagged(sentence: Column) -> Column:
    """``spdx:`` and the licence for each one that an SPDX tag names; ``?`` for unknown names."""
    names = F.split(F.regexp_replace(F.regexp_extract(sentence, TAG, 1), r" with [a-z0-9.+-]+|[()]", ""),
                    " (?:and|or) ")
    known = F.create_map(*[F.lit(x) for pair in SPDX.items() for x in pair])
    return F.transform(names, lambda n: F.coalesce(
        F.concat(F.lit("spdx:"), F.try_element_at(known, n)), F.lit("?")))


def sentence_ids(sentences: Column) -> Column:
    """Identifiers of known sentences; ``?`` for others."""
    def known(s: Column) -> Column:
        found = F
        for name, pattern in SENTENCES.items():
            found = found.when(s.rlike(f"^(?:{pattern}){END}"), name)
        return F.when(s.startswith("spdx-license-identifier"), tagged(s)).otherwise(
            F.array(found.otherwise("?")))

    return F.flatten(F.transform(sentences, known))


def match_rules(ids: Column) -> Column:
    """``struct(rest, found)``: licences whose sentences follow one another in ``ids``.

    A sentence serves one rule only, the first in the order of ``RULES``.
    """
    rules = F.array(*[F.struct(F.lit(name).alias("name"),
                               F.lit("".join(f"<{i}>" for i in parts)).alias("parts"))
                      for name, parts in RULES])
    line = F.concat(F.lit(""), F.array_join(F.transform(ids, lambda i: F.concat(
        F.lit("<"), i, F.lit(">"))), ""))
    start = F.struct(line.alias("rest"), F.array().cast("array<string>").alias("found"))
    return F.aggregate(rules, start, lambda s, r: F.struct(
        F.replace(s["rest"], r["parts"], F.lit("|")).alias("rest"),
        F.when(F.contains(s["rest"], r["parts"]), F.concat(s["found"], F.array(r["name"])))
        .otherwise(s["found"]).alias("found")))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licences that every document states, one row per input row.

    Returns ``doc_id``, the distinct ``licenses`` in alphabetical order, the
    ``sentences`` found as identifiers in text order, and ``unknown``, the
    number of licence-like sentences that aren't known.  Null and empty texts
    have none.
    """
    none = F.array().cast("array<string>")
    ids = F.when(F.col("text").rlike(HINT), sentence_ids(licence_sentences("text"))).otherwise(none)
    tags = F.transform(F.filter("ids", lambda i: i.startswith("spdx:")),
                       lambda i: F.replace(i, F.lit("spdx:"), F.lit("")))
    return (documents.select("doc_id", ids.alias("ids"))
            .select("doc_id", F.when(F.size("ids") > 0, F.array_sort(F.array_distinct(F.concat(
                        match_rules(F.col("ids"))["found"], tags)))).otherwise(none).alias("licenses"),
                    F.filter("ids", lambda i: i != "?").alias("sentences"),
                    F.size(F.filter("ids", lambda i: i == "?")).alias("unknown")))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences stated in the ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
