"""License name patterns, sentence patterns and matching rules for the license scanner.

All patterns apply to normalised sentences: lowercase words and version numbers separated by single
spaces, with "licence" spelled "license".
"""

from itertools import product

UNKNOWN_LICENSE = "NOASSERTION"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
PUBLIC_DOMAIN = "LicenseRef-Public-Domain"

# Legal keyword stems used as a prefilter. Sentences containing none of them are skipped.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "distribut",
    "warrant",
    "liable",
    "misrepresent",
    "advertising",
    "notice",
    "domain",
    "commons",
    "apache",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
    "under",
    "terms",
    "governed",
)


def _build_version_pattern(version: str) -> str:
    """Build a regex matching common spellings of a version, e.g. "v2", "2.0" or "version 2.0"."""
    major, minor = version.split(".")
    digits = rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"
    return rf" ?(?:either )?(?:version |v ?)?{digits}(?![.\d])"


def _build_gnu_patterns() -> dict[str, str]:
    families = {
        "AGPL": ("affero general public license|affero gpl|agpl", ["3.0"]),
        "LGPL": (
            "(?:lesser|library) general public license|lgpl",
            ["2.0", "2.1", "3.0"],
        ),
        "GPL": ("general public license|gpl", ["1.0", "2.0", "3.0"]),
        "GFDL": ("free documentation license|gfdl", ["1.1", "1.2", "1.3"]),
    }
    publisher = "(?: as published by the free software foundation)?"
    or_later = r"(?:\+|(?: of the license)? or(?: at your option)?(?: any)? later)"
    patterns = {}
    for family, (spellings, versions) in families.items():
        name = f"(?:gnu )?(?:{spellings})(?: {family.lower()}| license)?"
        for version in versions:
            patterns[f"{family}-{version}-or-later"] = (
                name + publisher + _build_version_pattern(version) + or_later
            )
            patterns[f"{family}-{version}-only"] = (
                name + publisher + _build_version_pattern(version)
            )
        patterns[family] = name
    return patterns


def _build_creative_commons_patterns() -> dict[str, str]:
    commercial_use = {"-NC": " (?:nc|non ?commercial)", "": ""}
    derivatives = {
        "-SA": " (?:sa|share ?alike)",
        "-ND": r" (?:nd|no ?deriv\w+(?: works)?)",
        "": "",
    }
    versions = {
        f"-{v}": f"(?: license)?{_build_version_pattern(v)}"
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0")
    }
    versions[""] = ""
    prefix = "(?:cc|creative commons|creativecommons org licenses)(?: cc)? (?:by|attribution)"
    return {
        f"CC-BY{c}{d}{v}": prefix + commercial_use[c] + derivatives[d] + versions[v]
        for c, d, v in product(commercial_use, derivatives, versions)
    }


# Name patterns keyed by SPDX identifier, most specific first. A family key such as "GPL" matches
# a license named without a version.
NAME_PATTERNS = {
    "MIT": "(?:mit|expat)",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "Apache-2.0": f"apache(?: software)?(?: license)?{_build_version_pattern('2.0')}",
    "Apache-1.1": f"apache(?: software)?(?: license)?{_build_version_pattern('1.1')}",
    "Apache": "apache(?: software)? license",
    "BSD-2-Clause": "(?:bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd)",
    "BSD-3-Clause": "(?:bsd (?:3|three) clause|(?:(?:3|three) clause|new|modified|revised) bsd)",
    "BSD-4-Clause": "(?:bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd)",
    "BSD": "bsd",
    "BSL-1.0": "boost software license",
    "MPL-2.0": f"(?:mozilla public license|mpl){_build_version_pattern('2.0')}",
    "MPL-1.1": f"(?:mozilla public license|mpl){_build_version_pattern('1.1')}",
    "EPL-2.0": f"(?:eclipse public license|epl){_build_version_pattern('2.0')}",
    "EPL-1.0": f"(?:eclipse public license|epl){_build_version_pattern('1.0')}",
    "CC0-1.0": "(?:creative commons )?cc0|creative ?commons (?:org publicdomain )?zero",
    **_build_gnu_patterns(),
    **_build_creative_commons_patterns(),
}

# Distinctive phrases from the published license texts, keyed by sentence identifier.
SENTENCE_PATTERNS = {
    "grant": (
        "(?:(?:re)?licensed|released|distributed|published|provided|offered|available|modify it"
        "|modify this document) under(?: the terms(?: and conditions)? of)?"
        "|subject to the terms of|(?:governed|covered) by|^license"
    ),
    "copyright": r"copyright (?:c |copyright )?\d{4}",
    "rights_reserved": "all rights reserved",
    "public_domain": (
        "(?:released|placed|dedicated|this (?:work|file|code|text) is) (?:in|into|to)"
        " the public domain"
    ),
    "commons_link": "(?=creativecommons org (?:licenses|publicdomain) )",
    "as_is": "the software is provided as is without warranty of any kind",
    "no_liability": r"in no event (?:shall|will) (?:\S+ ){1,12}be (?:held )?liable for any",
    "mit_permission": (
        "permission is hereby granted free of charge to any person obtaining a copy"
        " of this software"
    ),
    "mit_notice": (
        r"the above copyright notice and this permission notice (?:\w+ ){0,4}shall be included"
    ),
    "bsd_permission": (
        "redistribution and use in source and binary forms with or without modification"
        " are permitted"
    ),
    "bsd_source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "isc_permission": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose"
        " with or without fee is hereby granted"
    ),
    "isc_notice": "the above copyright notice and this permission notice appear in all copies",
    "isc_as_is": r"the software is provided as is and (?:\S+ ){1,6}disclaims? all warranties",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "zlib_notice": "this notice may not be removed or altered from any source distribution",
    "boost_permission": (
        "permission is hereby granted free of charge to any person or organization obtaining a copy"
    ),
    "boost_notice": "the copyright notices in the software and this entire statement",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "software distributed under the license is distributed on an as is basis",
    "apache_details": "see the license for the specific language governing",
    "apache_terms": "apache license version 2.0 january 2004",
    "gnu_title": r"(?=gnu (?:\w+ ){2,3}license version [\d.]+ (?:\d+ )?[a-z]+ \d{4}\b)",
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies of this license",
    "gnu_as_is": "in the hope that it will be useful but without any warranty",
    "gnu_details": r"see the gnu (?:\w+ ){2,3}license for more details",
    "gnu_copy": "you should have received a copy of the gnu",
    "mpl_copy": "if a copy of the mpl was not distributed with this file",
}

# Sentence patterns whose match is followed by a license name.
NAMING_SENTENCES = ("grant", "commons_link", "gnu_title")

# (license, sentence identifiers) rules in priority order. A "?" suffix marks an optional sentence.
# If the license is None, it is taken from the first matched sentence. Besides the identifiers
# above, rules can use "spdx_tag" and "title" (a sentence containing only a license name).
RULES = (
    (None, "spdx_tag"),
    (None, "title"),
    (
        "BSD-4-Clause",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement no_liability?",
    ),
    (
        "BSD-3-Clause",
        "bsd_permission bsd_source bsd_binary bsd_endorsement no_liability?",
    ),
    ("BSD-2-Clause", "bsd_permission bsd_source bsd_binary no_liability?"),
    ("MIT", "mit_permission mit_notice as_is? no_liability?"),
    ("MIT-0", "mit_permission as_is no_liability"),
    ("ISC", "isc_permission isc_notice isc_as_is? no_liability?"),
    ("0BSD", "isc_permission isc_as_is no_liability?"),
    ("Zlib", "no_liability? zlib_permission zlib_origin zlib_altered zlib_notice"),
    ("BSL-1.0", "boost_permission boost_notice as_is? no_liability?"),
    ("Unlicense", "unlicense"),
    ("Apache-2.0", "apache_terms"),
    (None, "gnu_title copyright? gnu_verbatim"),
    (None, "grant apache_compliance apache_copy? apache_as_is? apache_details?"),
    (None, "grant gnu_as_is gnu_details? gnu_copy?"),
    (None, "grant mpl_copy?"),
    (None, "commons_link"),
    (PUBLIC_DOMAIN, "public_domain"),
    (ALL_RIGHTS_RESERVED, "copyright? rights_reserved"),
)

# License identifier patterns keyed by category, from most to least restrictive.
TERMS = {
    "reserved": ALL_RIGHTS_RESERVED,
    "non_commercial": "CC-BY-NC.*",
    "no_derivatives": "CC-BY-ND.*",
    "unknown": UNKNOWN_LICENSE,
    "copyleft": "(?:[AL]?GPL|GFDL|MPL|EPL|CC-BY-SA).*",
    "permissive": r"MIT(?:-0)?|ISC|Zlib|Apache.*|0?BSD.*|BSL-1\.0|CC-BY(?:-[\d.]+)?",
    "public_domain": f"CC0.*|Unlicense|{PUBLIC_DOMAIN}",
}
