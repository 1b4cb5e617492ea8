"""Phrases and notice templates used for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """One sentence of a licence notice. Variants differing by a word or two share a ``family``."""

    label: str
    family: str
    text: str


# Exact-match phrases (consecutive words), mapped to their licence labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# GNU and Creative Commons licence names as they appear in notices, keyed by label.
_GNU = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
    "gfdl": "GNU Free Documentation License",
}
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Sentences from the standard notices of other common licences, keyed by label.
_SENTENCES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "cc0": ("has waived all copyright and related or neighboring rights to this work",),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "mit": (
        "Licensed under the MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "reserved": ("All rights reserved",),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}

TEMPLATES = (
    *(
        Template(label, "gnu", text)
        for label, name in _GNU.items()
        for text in (f"is licensed under the {name}", f"under the terms of the {name}")
    ),
    *(
        Template(label, "creative-commons", text)
        for label, name in _CREATIVE_COMMONS.items()
        for text in (
            f"licensed under {label} 4.0",
            f"under a Creative Commons {name} 4.0",
        )
    ),
    *(
        Template(label, label, text)
        for label, texts in _SENTENCES.items()
        for text in texts
    ),
)
