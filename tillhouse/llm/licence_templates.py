"""Text templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """The standard ``text`` of a licence notice, and the ``label`` assigned to its matches.

    A match must contain at least ``min_coverage`` of the template's words, each within ``slack``
    words of its expected position, and all of the ``key_phrases`` verbatim.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    min_coverage: float = 0.75
    slack: int = 2


def exact_phrase_template(label: str, text: str) -> LicenceTemplate:
    """Build a template that matches only when all of its words appear consecutively."""
    return LicenceTemplate(label, text, (text,), min_coverage=1.0, slack=0)


# Phrases that label a text regardless of the surrounding context.
BASE_PHRASES = (
    exact_phrase_template("cc-by", "cc by"),
    exact_phrase_template("gpl", "general public license"),
    exact_phrase_template("reserved", "all rights reserved"),
)

# Creative Commons conditions in addition to attribution, from abbreviation to full name.
_CC_CONDITIONS = {
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
    "nc": "NonCommercial",
    "nc-sa": "NonCommercial-ShareAlike",
    "nc-nd": "NonCommercial-NoDerivatives",
}

_GNU_LICENCES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}

# The notices that the publishers of common licences recommend, and their usual short forms.
NOTICES = (
    LicenceTemplate(
        "mit", "Licensed under the MIT License", ("MIT License",), min_coverage=0.6
    ),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenceTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    *[
        LicenceTemplate(label, text.format(name, version), (name, f"version {version}"))
        for label, (name, version) in _GNU_LICENCES.items()
        for text in (
            "Licensed under the {}, version {}",
            "you can redistribute it and/or modify it under the terms of the {} as published by "
            "the Free Software Foundation, either version {} of the License",
        )
    ],
    exact_phrase_template("cc0", "CC0 1.0"),
    exact_phrase_template("cc-by", "Creative Commons Attribution"),
    *[
        exact_phrase_template(f"cc-by-{abbreviation}", text)
        for abbreviation, full_name in _CC_CONDITIONS.items()
        for text in (
            f"CC BY-{abbreviation}",
            f"Creative Commons Attribution-{full_name}",
        )
    ],
)

TEMPLATES = (*BASE_PHRASES, *NOTICES)
