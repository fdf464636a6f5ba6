"""Default licence name and standard notice templates for licence scanning."""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

# Matches digits, lowercase letters and non-ASCII characters. ASCII letters are lowercased first.
WORD_PATTERN = "[0-9a-z\x80-\U0010ffff]+"
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class LicenseTemplate:
    """Template text that identifies a licence, with required key phrases in square brackets.

    A match allows each word to be up to ``slack`` positions from its position in the template.
    """

    label: str
    text: str
    slack: int = 3

    @property
    def words(self) -> list[str]:
        return tokenize(self.text)

    @property
    def key_phrases(self) -> list[list[str]]:
        return [
            tokenize(phrase)
            for phrase in re.findall(r"\[(.*?)\]", self.text, re.DOTALL)
        ]


def tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWER))


# Licence family names, which require an exact phrase match.
NAME_TEMPLATES = (
    LicenseTemplate("gpl", "[GNU General Public License]", slack=0),
    LicenseTemplate("apache", "[Apache License]", slack=0),
    LicenseTemplate("cc-by", "[CC BY]", slack=0),
    LicenseTemplate("mit", "[MIT License]", slack=0),
)

# Excerpts from the official licence notices, which identify the specific licence.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl", "under the terms of the GNU [Affero General Public License]"
    ),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]", slack=0),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by-4.0",
        "licensed under a Creative Commons [Attribution 4.0] International License",
    ),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]", slack=0),
    LicenseTemplate("cc-by-nc", "Creative Commons [Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-nd", "[CC BY-ND]", slack=0),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]", slack=0),
    LicenseTemplate("cc-by-sa", "Creative Commons [Attribution-ShareAlike]"),
    LicenseTemplate("cc0-1.0", "[CC0 1.0] Universal"),
    LicenseTemplate(
        "gpl-2.0", "under the [GNU General Public License], [version 2]", slack=10
    ),
    LicenseTemplate(
        "gpl-3.0", "under the [GNU General Public License], [version 3]", slack=10
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the GNU [Lesser General Public License]"
    ),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
)
