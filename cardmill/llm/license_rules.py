"""Signatures for detecting licenses and rights statements, in descending order of priority.

Patterns match whole words that have been lowercased and joined by single spaces, so "CC BY-NC 4.0" becomes
``cc by nc 4 0``. Matching runs on UTF-8 bytes, so write non-ASCII letters as literals, never in a character class.
Every match must contain one of the signature's keywords, or the prefilter could skip it. Labels are lowercase SPDX
identifiers where one exists, and omit the version if the text doesn't specify it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class LicenseSignature(NamedTuple):
    label: str
    keywords: str
    pattern: str
    confidence: float
    is_base: bool = False
    """Whether this is a base phrase, which is always reported, even inside a more specific match."""


LICENSE = "licen[cs]e"
LICENSE_WORDS = "license licence"
WORD_GAP = "(?: [^ ]+){0,8}?"
VERSION = "(?:version |ver |v ?)?"
LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
OR_LATER = f"(?:of the {LICENSE} )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
PUBLISHED_BY_FSF = "(?:as published by the free software foundation (?:either )?)?"

# Phrases that appear only in a license's full text or standard header.
LICENSE_TEXT_RULES = (
    ("mit-0", "mit", f"mit no attribution(?: {LICENSE})?"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("mit", "deal", "to deal in the software without restriction"),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "supporting",
        "both that copyright notice and this permission notice appear in supporting documentation",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software must",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software without specific",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "to any person or organization obtaining a copy of the software and accompanying",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "postgresql",
        "agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    (
        "ofl-1.1",
        "font",
        "neither the font software nor any of its individual components",
    ),
    (
        "cc0-1.0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc-pdm-1.0",
        "restrictions",
        "free of known (?:copyright restrictions|restrictions under copyright law)",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("artistic-1.0-perl", "perl", "under the same terms as perl(?: 5)? itself"),
    ("ruby", "ruby", "under the same terms as ruby(?: itself)?"),
    (
        "mpl-2.0-no-copyleft-exception",
        "incompatible",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "verbatim-copying",
        "verbatim",
        "verbatim copying and distribution of this entire (?:article|document)",
    ),
)

# URLs where licenses are published.
URL_RULES = (
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "mit", "opensource org licenses? mit|mit license org"),
    ("isc", "isc", "opensource org licenses? isc"),
    ("mpl-2.0", "mpl", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "epl", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "epl", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc0-1.0", "publicdomain", "creativecommons org publicdomain zero 1 0"),
    ("cc-pdm-1.0", "publicdomain", "creativecommons org publicdomain mark 1 0"),
    ("odbl-1.0", "odbl", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "pddl", "opendatacommons org licenses pddl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl-1.1", "ofl openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("lppl", "lppl", "latex project org lppl"),
    ("agpl", "agpl", "gnu org licenses agpl"),
    ("lgpl", "lgpl lesser", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("gpl", "gpl", "gnu org (?:licenses|copyleft) gpl"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
)

# Names and identifiers that refer to exactly one license.
EXACT_NAME_RULES = (
    (
        "apache-2.0-with-llvm-exception",
        "llvm",
        f"apache (?:{LICENSE} )?{VERSION}2 0 with llvm exceptions?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{LICENSE} {VERSION}2(?: 0)?|apache {VERSION}2 0",
    ),
    ("apache-2.0", "asl alv2", "asl 2 0|alv2"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 1"),
    ("bsd-2-clause-patent", "bsd", "bsd (?:2 clause (?:plus )?|plus )patent"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "simplified freebsd", f"(?:simplified bsd|freebsd) {LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE}"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {LICENSE}",
    ),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("mit-0", "mit", f"mit 0 {LICENSE}|identifier mit 0"),
    ("mit", "mit", f"mit (?:x11 |expat )?{LICENSE}d?"),
    ("mit", "mit", f"{LICENSED_UNDER}mit|{LICENSE} (?:identifier )?mit"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}d?|{LICENSE} (?:identifier )?isc"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}|{LICENSE} identifier zlib"),
    ("libpng", "png libpng", f"(?:png reference library|libpng) {LICENSE}"),
    ("curl", "curl", f"curl {LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LICENSE}"),
    ("icu", "icu", f"icu {LICENSE}"),
    ("unicode-3.0", "unicode", f"unicode {LICENSE} {VERSION}3"),
    ("vim", "vim", f"vim {LICENSE}"),
    ("ruby", "ruby", f"ruby {LICENSE}"),
    (
        "php-3.01",
        "php",
        f"php {LICENSE} {VERSION}3 01|version 3 01 of the php {LICENSE}",
    ),
    (
        "psf-2.0",
        "python psf",
        f"(?:python software foundation|psf) {LICENSE}(?: {VERSION}2(?: 0)?)?",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope public {LICENSE}|zpl) {VERSION}2 1"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}(?: {VERSION}1 0)?"),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION}2(?: 0)?"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION}1 1"),
    ("mpl-1.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION}1 0"),
    ("npl-1.1", "netscape", f"netscape public {LICENSE} {VERSION}1 1"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION}2 0"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION}1 0"),
    ("edl-1.0", "eclipse", f"eclipse distribution {LICENSE}(?: {VERSION}1 0)?"),
    ("cpl-1.0", "common", f"common public {LICENSE}(?: {VERSION}1 0)?"),
    ("cpal-1.0", "attribution cpal", f"common public attribution {LICENSE}|cpal 1 0"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}(?: {VERSION}1 0)?"),
    (
        "cddl-1.1",
        "cddl common",
        f"(?:common development and distribution {LICENSE}|cddl) {VERSION}1 1",
    ),
    (
        "cddl-1.0",
        "cddl common",
        f"(?:common development and distribution {LICENSE}|cddl) {VERSION}1 0",
    ),
    ("spl-1.0", "sun", f"sun public {LICENSE}"),
    ("sissl", "sun sissl", f"sun industry standards source {LICENSE}|sissl"),
    (
        "eupl-1.2",
        "eupl european",
        f"(?:european union public {LICENSE}|eupl) {VERSION}1 2",
    ),
    (
        "eupl-1.1",
        "eupl european",
        f"(?:european union public {LICENSE}|eupl) {VERSION}1 1",
    ),
    (
        "cecill-2.1",
        "cecill",
        f"cecill (?:free software {LICENSE} agreement )?{VERSION}2 1",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("artistic-2.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION}1 0"),
    ("clartistic", "clarified", f"clarified artistic {LICENSE}"),
    ("afl-3.0", "academic afl", f"(?:academic free {LICENSE}|afl) {VERSION}3 0"),
    ("afl-2.1", "academic afl", f"(?:academic free {LICENSE}|afl) {VERSION}2 1"),
    ("osl-3.0", "software osl", f"(?:open software {LICENSE}|osl) {VERSION}3 0"),
    ("osl-2.1", "software osl", f"(?:open software {LICENSE}|osl) {VERSION}2 1"),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {LICENSE}|ecl) {VERSION}2 0",
    ),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}(?: ms pl)?"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}(?: ms rl)?"),
    ("apsl-2.0", "apple apsl", f"(?:apple public source {LICENSE}|apsl) {VERSION}2 0"),
    ("qpl-1.0", "q qpl", f"q public {LICENSE}|qpl 1 0"),
    ("rpl-1.5", "reciprocal", f"reciprocal public {LICENSE} {VERSION}1 5"),
    ("upl-1.0", "permissive upl", f"universal permissive {LICENSE}|upl 1 0"),
    ("nasa-1.3", "nasa", f"nasa open source agreement(?: {VERSION}1 3)?"),
    (
        "lppl-1.3c",
        "latex lppl",
        f"(?:latex project public {LICENSE}|lppl) {VERSION}1 3c?",
    ),
    ("oldap-2.8", "openldap", f"openldap public {LICENSE}(?: {VERSION}2 8)?"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("ijg", "jpeg", f"independent jpeg group (?:s )?{LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{LICENSE}",
    ),
    ("blueoak-1.0.0", "oak blueoak", f"blue oak model {LICENSE}|blueoak 1 0 0"),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"(?:mulan permissive software {LICENSE}|mulan ?psl) {VERSION}2(?: 0)?",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "(?:the|identifier) unlicense"),
    ("beerware", "beerware beer", f"beer ?ware {LICENSE}"),
    ("ofl-1.1", "font ofl", f"(?:open font {LICENSE}|ofl) {VERSION}1 1"),
    ("ipa", "ipa", f"ipa font {LICENSE}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {LICENSE}"),
    (
        "cern-ohl-s-2.0",
        "cern",
        "cern ohl s|cern open hardware licence version 2 strongly reciprocal",
    ),
    (
        "cern-ohl-w-2.0",
        "cern",
        "cern ohl w|cern open hardware licence version 2 weakly reciprocal",
    ),
    (
        "cern-ohl-p-2.0",
        "cern",
        "cern ohl p|cern open hardware licence version 2 permissive",
    ),
    ("tapr-ohl-1.0", "tapr", f"tapr (?:open hardware {LICENSE}|ohl)"),
    ("sspl-1.0", "server sspl", f"server side public {LICENSE}|sspl {VERSION}1(?: 0)?"),
    (
        "busl-1.1",
        "business busl",
        f"business source {LICENSE}(?: {VERSION}1 1)?|busl 1 1",
    ),
    ("elastic-2.0", "elastic elv2", f"elastic {LICENSE} {VERSION}2(?: 0)?|elv2"),
    ("fsl-1.1", "functional fsl", f"functional source {LICENSE}|fsl 1 1"),
    ("polyform-noncommercial-1.0.0", "polyform", "polyform non ?commercial"),
    ("polyform-small-business-1.0.0", "polyform", "polyform small business"),
    ("polyform-shield-1.0.0", "polyform", "polyform shield"),
    ("commons-clause", "commons", f"commons clause(?: {LICENSE} condition)?"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("parity", "parity", f"parity public {LICENSE}"),
    ("prosperity", "prosperity", f"prosperity public {LICENSE}"),
    ("creativeml-openrail-m", "creativeml", "creativeml open ?rail(?: m)?"),
    ("bigscience-rail", "bigscience", "bigscience (?:bloom |open ?)?rail"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "zero", "(?:creative commons|cc) zero"),
    ("cc-pdm-1.0", "mark", "public domain mark(?: 1 0)?"),
    ("odbl-1.0", "odbl database", f"odbl(?: {VERSION}1 0)?|open database {LICENSE}"),
    ("odc-by-1.0", "odc commons", f"odc by|open data commons attribution {LICENSE}"),
    (
        "pddl-1.0",
        "pddl dedication",
        f"odc pddl|pddl 1 0|public domain dedication and {LICENSE}",
    ),
    ("dbcl-1.0", "dbcl database", f"dbcl|database contents {LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing-1.0",
        "sharing",
        f"(?:cdla|community data {LICENSE} agreement) sharing",
    ),
    ("c-uda-1.0", "computational", "computational use of data agreement"),
    ("o-uda-1.0", "agreement", "open use of data agreement"),
    (
        "ogl-canada-2.0",
        "canada",
        f"open government {LICENSE} canada|licence du gouvernement ouvert canada",
    ),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {LICENSE}|ogl(?: uk)?) {VERSION}3(?: 0)?",
    ),
    (
        "ogl-uk-2.0",
        "government ogl",
        f"(?:open government {LICENSE}|ogl(?: uk)?) {VERSION}2(?: 0)?",
    ),
    ("opl-uk-3.0", "parliament", f"open parliament {LICENSE}"),
    ("nlod", "nlod norwegian", f"nlod|norwegian {LICENSE} for open government data"),
    (
        "etalab-2.0",
        "ouverte etalab",
        f"licence ouverte(?: open licence)?(?: {VERSION}2 0)?|etalab 2 0",
    ),
    (
        "dl-de-by-2.0",
        "datenlizenz dl",
        "datenlizenz deutschland (?:– )?namensnennung|dl de by 2 0",
    ),
    (
        "dl-de-zero-2.0",
        "datenlizenz dl",
        "datenlizenz deutschland (?:– )?zero|dl de zero 2 0",
    ),
    ("iodl-2.0", "iodl italian", f"iodl {VERSION}2 0|italian open data {LICENSE}"),
    ("lal", "art", f"free art {LICENSE}|licence art libre"),
    ("opubl-1.0", "publication", f"open publication {LICENSE}"),
    ("open-game-license", "game", f"open game {LICENSE}"),
    ("classpath-exception-2.0", "classpath", "classpath exception"),
    ("gcc-exception-3.1", "gcc", "gcc runtime library exception"),
)

# Rights reservations and permissions that don't name a license.
STATEMENT_RULES = (
    (
        "no-ai-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|artificial|machine|language)",
    ),
    (
        "no-ai-training",
        "training",
        "(?:ai|machine learning) training is (?:prohibited|not permitted|forbidden)",
    ),
    ("no-ai-training", "noai noimageai", "no(?:image)?ai"),
    (
        "tdm-reserved",
        "mining",
        "rights (?:are )?reserved including (?:those |rights )?for text and data mining",
    ),
    (
        "tdm-reserved",
        "mining",
        "text (?:and|und) data mining (?:is |sind |ist )?(?:prohibited|reserved|vorbehalten)",
    ),
    ("tdm-reserved", "tdm", "tdm reservation 1"),
    (
        "no-reproduction",
        "reproduced",
        "no part of this [^ ]+ may be (?:used or )?reproduced",
    ),
    (
        "no-reproduction",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-reproduction",
        "prohibited",
        f"unauthori[sz]ed (?:copying|reproduction|distribution){WORD_GAP} prohibited",
    ),
    (
        "no-reproduction",
        "permission",
        f"not be (?:copied|reproduced){WORD_GAP} without{WORD_GAP} permission",
    ),
    (
        "no-reproduction",
        "interdite",
        "reproduction (?:m(?:ê|e)me partielle )?(?:est )?interdite",
    ),
    (
        "no-reproduction",
        "nachdruck",
        "nachdruck (?:auch auszugsweise )?(?:verboten|nur mit genehmigung)",
    ),
    ("no-reproduction", "prohibida", "prohibida (?:su|la) reproducci(?:ó|Ó|o)n"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "sold", "is licen[cs]ed not sold"),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:prohibited|not permitted)",
    ),
    (
        "research-only",
        "research academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
    (
        "by-permission",
        "permission",
        "(?:reprinted|reproduced|republished) (?:by|with) (?:kind )?permission",
    ),
    ("reserved", "reserved", "all rights are reserved|all right reserved"),
    ("reserved", "droits", "tous droits r(?:é|É|e)serv(?:é|É|e)s"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    (
        "reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "wszelkie", "wszelkie prawa zastrze(?:ż|Ż|z)one"),
    (
        "us-government-work",
        "government",
        "is a work of the (?:united states|u s|us) (?:federal )?government",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|donated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|text|code|book|image|software) is in the public domain",
    ),
    ("public-domain", "domaine", "(?:est|plac(?:é|e)e?) dans le domaine public"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    (
        "public-domain",
        "dominio",
        "(?:obra|texto) (?:es de|est(?:á|a) en el) dominio p(?:ú|u)blico",
    ),
)

# License family names that don't specify a version or variant.
FAMILY_RULES = (
    (
        "agpl",
        "affero agpl",
        f"(?:gnu )?(?:affero (?:general public {LICENSE}|gpl)|agpl)",
    ),
    (
        "lgpl",
        "lesser library lgpl",
        f"(?:gnu )?(?:(?:lesser|library) (?:general public {LICENSE}|gpl)|lgpl)",
    ),
    (
        "gfdl",
        "documentation gfdl fdl",
        f"(?:gnu )?free documentation {LICENSE}|gfdl|gnu fdl",
    ),
    ("gpl", "gpl", f"gnu gpl|{LICENSED_UNDER}gpl|gpl {LICENSE}d?"),
    (
        "gpl",
        "licence",
        "general public licence|licence publique g(?:é|e)n(?:é|e)rale gnu",
    ),
    ("gpl", "licencia", "licencia p(?:ú|u)blica general (?:de )?gnu"),
    ("apache", "apache", f"apache (?:software )?{LICENSE}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?|{LICENSED_UNDER}bsd"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("cddl", "common", f"common development and distribution {LICENSE}"),
    ("eupl", "european eupl", f"european union public {LICENSE}|{LICENSED_UNDER}eupl"),
    ("cecill", "cecill", f"cecill {LICENSE}|licence cecill"),
    (
        "artistic",
        "artistic",
        f"{LICENSED_UNDER}artistic {LICENSE}|perl artistic {LICENSE}",
    ),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("osl", "software", f"open software {LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    ("elastic", "elastic", f"elastic {LICENSE}"),
    ("openrail", "openrail responsible", f"openrail|responsible ai {LICENSE}"),
    ("ogl", "government", f"open government {LICENSE}"),
    (
        "creative-commons",
        "commons",
        f"creative commons (?:{LICENSE}|lizenz)|{LICENSED_UNDER}creative commons",
    ),
    ("creative-commons", "commons", "licen(?:ce|cia|za|ça) creative commons"),
)

# Weak signals that rights are claimed or granted, without specifying the terms.
HINT_RULES = (
    ("some-rights-reserved", "reserved", "some rights reserved"),
    (
        "see-license-file",
        LICENSE_WORDS,
        f"(?:see|found in) the (?:accompanying )?{LICENSE} (?:txt |md )?file",
    ),
    ("see-license-file", "copying", "see (?:the )?(?:file copying|copying file)"),
    (
        "copyright",
        "copyright copr",
        "(?:copyright|copr) (?:c |© ?)?(?:19|20)[0-9][0-9]",
    ),
    ("copyright", "©", "© (?:19|20)[0-9][0-9]"),
)

BASE_PHRASE_RULES = (
    ("cc-by", "cc", "cc by"),
    ("gpl", "license", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

# GNU licenses as (label, keywords, full name pattern, versions).
GNU_LICENSES = (
    ("agpl", "affero", f"affero (?:general public {LICENSE}|gpl)", ("3.0", "1.0")),
    (
        "lgpl",
        "lesser library",
        f"(?:lesser|library) (?:general public {LICENSE}|gpl)",
        ("3.0", "2.1", "2.0"),
    ),
    ("gfdl", "documentation", f"free documentation {LICENSE}", ("1.3", "1.2", "1.1")),
    ("gpl", "general", f"general public {LICENSE}", ("3.0", "2.0", "1.0")),
)

# Creative Commons licenses: the conditions that can follow attribution (BY), their full names, and the versions.
CC_CONDITIONS = (("nc", "nd"), ("nc", "sa"), ("nc",), ("nd",), ("sa",), ())
CC_NAMES = {
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0", "")


def _generate_gnu_rules() -> Iterator[tuple[str, str, str]]:
    for label, keywords, name, versions in GNU_LICENSES:
        for version in versions:
            major, minor = version.split(".")
            number = f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}"
            pattern = f"(?:gnu )?(?:{name} (?:{label} )?{PUBLISHED_BY_FSF}{VERSION}|{label}(?: {VERSION}|v?)){number}"
            all_keywords = f"{keywords} {label} {label}{major} {label}v{major}"
            yield f"{label}-{version}-or-later", all_keywords, f"{pattern} {OR_LATER}"
            yield f"{label}-{version}", all_keywords, f"{pattern}(?: only)?|version {number} of the gnu {name}"


def _generate_cc_rules() -> Iterator[tuple[str, str, str]]:
    for conditions in CC_CONDITIONS:
        code = " ".join(["by", *conditions])
        name = " ".join(
            ["attribution", *(CC_NAMES[condition] for condition in conditions)]
        )
        pattern = f"(?:(?:cc|creative commons|creativecommons org licenses) {code}|(?:cc|creative commons) {name})"
        for version in CC_VERSIONS:
            version_suffix = (
                version and f" (?:{LICENSE} )?{VERSION}{version.replace('.', ' ')}"
            )
            label = "-".join(filter(None, ["cc", "by", *conditions, version]))
            yield label, "cc commons creativecommons", pattern + version_suffix


SIGNATURES = (
    *(LicenseSignature(*rule, 0.99) for rule in LICENSE_TEXT_RULES),
    *(
        LicenseSignature(*rule, 0.95)
        for rule in (*_generate_gnu_rules(), *_generate_cc_rules(), *EXACT_NAME_RULES)
    ),
    *(LicenseSignature(*rule, 0.9) for rule in URL_RULES),
    *(LicenseSignature(*rule, 0.8) for rule in STATEMENT_RULES),
    *(LicenseSignature(*rule, 0.7) for rule in FAMILY_RULES),
    *(LicenseSignature(*rule, 0.6, is_base=True) for rule in BASE_PHRASE_RULES),
    *(LicenseSignature(*rule, 0.3) for rule in HINT_RULES),
)
