"""Licence detection templates: public licence names and their recommended standard notices."""

from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern for a licence ``label``. Its ``{key phrases}`` must match exactly; the rest may vary."""

    label: str
    text: str


# Plain licence names, matched anywhere in a document.
NAMES = (
    Template("gpl", "{GNU General Public License}"),
    Template("apache", "{Apache License}"),
    Template("cc-by", "{CC BY}"),
    Template("mit", "{MIT License}"),
)

# Creative Commons conditions beyond attribution, and their spelling variants.
_CONDITIONS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "nd": ("NoDerivatives", "No Derivatives", "NoDerivs", "No Derivative Works"),
    "sa": ("ShareAlike", "Share Alike"),
}
_COMBINATIONS = (("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))

# Common SPDX identifiers and their labels. A suffix such as -only or -or-later does not change the label.
_SPDX_LABELS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2.0",
    "GPL-2.0": "gpl-2.0",
    "GPL-3.0": "gpl-3.0",
    "LGPL": "lgpl",
    "AGPL": "agpl",
    "GFDL": "gfdl",
    "MPL-2.0": "mpl-2.0",
    "EPL": "epl",
    "BSD": "bsd",
    "ISC": "isc",
    "Unlicense": "unlicense",
    "CC0-1.0": "cc0-1.0",
}

# Versions, variants and the opening words of standard notices.
NOTICES = (
    Template("gpl-2.0", "{GNU General Public License}, {version 2}"),
    Template("gpl-3.0", "{GNU General Public License}, {version 3}"),
    Template(
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation; {version 2}",
    ),
    Template(
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation, {version 3}",
    ),
    Template("lgpl", "{GNU Lesser General Public License}"),
    Template("agpl", "{GNU Affero General Public License}"),
    Template("gfdl", "{GNU Free Documentation License}"),
    Template("apache-2.0", "{Apache License}, Version {2.0}"),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Template("epl", "{Eclipse Public License}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} "
        "is hereby granted",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0-1.0", "{CC0 1.0} Universal"),
    Template("cc-by", "{Creative Commons Attribution}"),
    *(
        Template("-".join(["cc-by", *conditions]), f"{{CC BY {' '.join(conditions)}}}")
        for conditions in _COMBINATIONS
    ),
    *(
        Template(
            "-".join(["cc-by", *conditions]),
            f"{{Creative Commons Attribution {' '.join(spellings)}}}",
        )
        for conditions in _COMBINATIONS
        for spellings in product(*map(_CONDITIONS.get, conditions))
    ),
    *(
        Template(label, f"{{SPDX-License-Identifier}}: {{{spdx_id}}}")
        for spdx_id, label in _SPDX_LABELS.items()
    ),
    Template("all-rights-reserved", "{All rights reserved}"),
)
