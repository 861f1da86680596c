"""Names of licences in running text. Each word that tells one licence from another counts: the family, its
version, and parts such as Affero, Lesser or NonCommercial."""

from __future__ import annotations

import bisect
import re
from dataclasses import dataclass

_WORD = re.compile(r"v(?=\.?\s?\d)|[^\W\d_]+?(?=v\d)|[^\W\d_]+|\d+(?:\.\d+)*", re.IGNORECASE)
_SAME = {"licence": "license", "licences": "licenses", "licenced": "licensed", "v": "version"}


class Words:
    """The words of a text in lower case and in one spelling, with their places. ``joined`` has them with a blank,
    a line feed or, at the end of a sentence or paragraph, a bar between two."""

    def __init__(self, text: str) -> None:
        found = list(_WORD.finditer(text))
        self.text = text
        self.spans = [match.span() for match in found]
        self.words = [re.sub(r"^(\d+)\.0$", r"\1", _SAME.get(word, word)) for word in (match[0].lower() for match in found)]
        parts, self.places, at = [], [], 0
        for n, word in enumerate(self.words):
            self.places.append(at)
            between = text[self.spans[n][1]:self.spans[n + 1][0]] if n + 1 < len(found) else ""
            ends = re.search(r"[.!?]\s|\n\s*\n", between) and word != "version"
            parts += word, "|" if ends else "\n" if "\n" in between else " "
            at += len(word) + 1
        self.joined = "".join(parts)[:-1]

    def at(self, place: int) -> int:
        """The word that starts at this place of ``joined``, or the next one."""
        return bisect.bisect_left(self.places, place)

    def after(self, place: int) -> int:
        """The word that starts at this place of the text, or the next one."""
        return bisect.bisect_left(self.spans, (place, 0))


@dataclass(frozen=True)
class Name:
    """Words ``start`` to ``end`` (exclusive) name this licence."""

    start: int
    end: int
    license: str


_VERSION = r"(?: version)? (\d+(?:\.\d+)*)"
_GNU = rf"(?: [al]?gpl)?(?:(?: as published by the free software foundation)?(?: either)?{_VERSION})?(?: license)?"
_PARTS = {"BY": "by|attribution", "NC": "nc|non ?commercial", "ND": "nd|no ?deriv(?:ative|s|atives)?", "SA": "sa|share ?alike"}
_CLAUSES = {"two": "2", "simplified": "2", "three": "3", "new": "3", "modified": "3", "revised": "3", "style": "3", "four": "4"}
#: A short name without "license" or a version is one only at the end of a line or sentence, or in a list.
_ALONE = r"(?=[\n|]|$| or | and )"
#: Licence families and how they are written; a group holds the version.
_FAMILIES = tuple((family, re.compile((r"(?<![^\s|])(?:version (\d+(?:\.\d+)*) of the )?(?:" + form + r")(?![^\s|])(?! (?:compatible|like)\b)")
                                      .replace(" ", r"[ \n]"))) for family, form in (
    ("Apache", rf"apache(?: software)?(?: licensed?(?:{_VERSION})?|{_VERSION}(?: licensed?)?|{_ALONE})"),
    ("AGPL", rf"(?:gnu )?(?:affero (?:gnu )?general public license|agpl){_GNU}"),
    ("LGPL", rf"(?:gnu )?(?:(?:lesser|library) general public license|lgpl){_GNU}"),
    ("GPL", rf"(?:gnu )?(?:general public license|gpl){_GNU}"),
    ("MPL", rf"(?:mozilla public license|mpl)(?: mpl)?(?:{_VERSION})?"),
    ("EPL", rf"(?:eclipse public license|epl)(?: epl)?(?:{_VERSION})?"),
    ("CC0", rf"(?:cc|creative commons) (?:0|zero)(?:{_VERSION})?(?: universal)?(?: license)?"),
    ("CC", rf"(?:cc|creative commons)(?: (?:{'|'.join(_PARTS.values())}))+(?:{_VERSION})?(?: international| unported)?(?: public)?(?: license)?"),
    ("BSD", r"(?:([234]|two|three|four) clause |(new|modified|revised|simplified) )?bsd"
            rf"(?: ([234]|two|three|four) clause(?: licensed?)?| (style) license| licensed?|{_ALONE})"),
    ("MIT", rf"mit(?: licensed?|{_ALONE})"),
    ("ISC", rf"isc(?: licensed?|{_ALONE})"),
    ("Zlib", rf"zlib(?: licensed?|{_ALONE})"),
    ("BSL", rf"boost software license(?:{_VERSION})?|bsl{_VERSION}"),
    ("Unlicense", r"unlicense"),
))


def _license(family: str, match: re.Match) -> str:
    version = next(filter(None, match.groups()), None)
    if family == "BSD":
        return f"BSD-{_CLAUSES.get(version, version)}-Clause" if version else family
    if family == "CC":
        said = re.sub(r"\s", " ", match[0])
        family = "-".join(["CC", *(part for part in ("BY", "NC", "ND", "SA") if re.search(rf"\b(?:{_PARTS[part]})\b", said))])
    return f"{family}-{version if '.' in version else version + '.0'}" if version else family


def names_in(words: Words) -> list[Name]:
    """The licences named, in order. Of names that overlap the longest counts, as "Affero General Public License"
    is not the General Public License."""
    found = [(match.start(), match.end(), _license(family, match)) for family, form in _FAMILIES for match in form.finditer(words.joined)]
    names, reached = [], 0
    for start, end, name in sorted(found, key=lambda x: (x[0], -x[1])):
        if start >= reached:
            names.append(Name(words.at(start), words.at(end), name))
            reached = end
    return names
