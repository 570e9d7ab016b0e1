"""Templates for detecting the names and notices of common licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """Licence text of at least two words, with the ``key_phrases`` required for a match.

    A ``verbatim`` template is a licence name: it must match in full, and its positions are reported.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    verbatim: bool = False


NAME_TEMPLATES = (
    Template("mit", "MIT License", verbatim=True),
    Template("apache", "Apache License", verbatim=True),
    Template("gpl", "General Public License", verbatim=True),
)

#: Distinctive sentences from the licences' published texts and standard headers.
NOTICE_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    Template("mit", "SPDX-License-Identifier: MIT", ("identifier mit",)),
    Template("apache", "www.apache.org/licenses/LICENSE-2.0", ("apache org licenses",)),
    Template("apache", "SPDX-License-Identifier: Apache-2.0", ("identifier apache",)),
    Template("gpl", "SPDX-License-Identifier: GPL", ("identifier gpl",)),
    Template("lgpl", "GNU Lesser General Public License", ("lesser general public",)),
    Template("agpl", "GNU Affero General Public License", ("affero general public",)),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    Template("bsd", "SPDX-License-Identifier: BSD", ("identifier bsd",)),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        ("mozilla public",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    Template("cc0", "CC0 1.0 Universal", ("cc0",)),
    Template("cc-by", "Licensed under CC BY 4.0", ("cc by 4",)),
    Template(
        "cc-by", "Creative Commons Attribution 4.0 International", ("attribution 4",)
    ),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Template(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("attribution sharealike",),
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Template(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", ("noncommercial",)
    ),
    Template("proprietary", "All rights reserved", ("all rights reserved",)),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
